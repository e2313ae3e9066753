from stallbook.cli import build_jobs_parser, run
from stallbook.llm import jobs
from stallbook.registry import discover_jobs

parser, _ = build_jobs_parser(
    discover_jobs(jobs), "stallbook.llm", "Training data preparation on Spark."
)
run(parser)
