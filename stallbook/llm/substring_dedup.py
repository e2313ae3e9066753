"""Substring deduplication: find and remove exact or near-duplicate passages across documents.

Each text is reduced to seeds using minimizers: the word k-mer with the smallest hash in every
window. A seed is joined only to its first occurrence in the corpus, so the number of matches grows
linearly rather than quadratically with the number of copies. The matches between two documents are
chained, and only the words around a chain are fetched for alignment.

Two documents may diverge from their common source in the same way, and so share more with each
other than with the source. A second join on the few word runs that cross such a divergence point
finds the remaining matches.

This covers exact duplicates, but edits can break every seed in a passage. Words not yet covered by
a passage therefore go through the exhaustive search in ``fuzzy_repeats``.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from stallbook.llm.chaining import (
    Anchor,
    Passage,
    align_chain,
    find_collinear_chains,
    find_exact_matches,
)
from stallbook.llm.corpus import temp_column_name, sanitized_text, with_text
from stallbook.llm.fuzzy_repeats import WORD_TYPE, FuzzySearch
from stallbook.llm.hash_sieve import HashSieve
from stallbook.llm.seed_census import find_candidate_seeds
from stallbook.llm.words import packed_words, shingle_hashes, word_hashes
from stallbook.llm.workers import make_row_udf
from stallbook.operators.joins import lookup, union_all
from stallbook.sources.scratch import pinned, materialize_result, short_lived_shuffles

# Seeds with more occurrences than this are compared in tiles of roughly this size per side.
PLACES_PER_TILE = 10_000
TILES_AT_ONCE = 128
# Shuffle budget for context words per pass: a multiple of the corpus size, but at least 512 MB.
CORPORA_PER_PASS = 1.5
MIN_WORDS_PER_PASS = 128 << 20

# Sentinel hash for a run that extends past the end of the text.
_TRUNCATED = 0
_PASSAGES_SCHEMA = (
    "array<struct<start_word int, end_word int, source_start_word int, source_end_word int,"
    " similarity double>>"
)
_ALIGNMENT_SCHEMA = (
    f"passage {_PASSAGES_SCHEMA}, parting array<struct<run bigint, x int>>"
)


@dataclass(frozen=True)
class PassageSearch:
    """Match thresholds and seeding parameters for repeated passages. All sizes are in words.

    Attributes:
        min_similarity: Minimum value of 1 - (word edit distance / length of the longer side).
        window: Minimizer window size: the number of consecutive k-mers from which an exact-match
            seed is selected. Fuzzy seeds are derived from ``min_words`` and ``min_similarity``.
        max_gap: Maximum gap between two seeds in the same passage.
    """

    min_words: int = 50
    min_similarity: float = 0.8
    seed_words: int = 7
    window: int = 16
    max_gap: int = 64

    def __post_init__(self):
        if self.context_words < self.seed_words:
            raise ValueError("the shortest passage must hold a whole window of k-mers")
        if not 0 < self.min_similarity <= 1:
            raise ValueError("need 0 < min_similarity <= 1")

    @property
    def fuzzy(self) -> FuzzySearch:
        return FuzzySearch(self.min_words, self.min_similarity)

    @property
    def context_words(self) -> int:
        """Minimum length of an exact repeat of ``min_words``, measured from its first seed."""
        return self.min_words - self.window + 1

    @property
    def min_span(self) -> int:
        """Minimum seed span of an exact repeat of ``min_words``. Shorter chains are not aligned."""
        return max(self.context_words - self.window + 1, self.seed_words)

    def seeds(self, text: str) -> tuple[np.ndarray, ...] | None:
        """Return each seed's hash and position, plus the context and passage hashes from there."""
        words = word_hashes(text)
        if len(words) < self.min_words:
            return None
        kmers = shingle_hashes(words, self.seed_words)
        minimizers = sliding_window_view(kmers, self.window).argmin(axis=1)
        minimizers += np.arange(len(minimizers))
        positions = minimizers[np.diff(minimizers, prepend=-1) > 0]

        def hash_runs(size: int) -> np.ndarray:
            last = size - self.seed_words
            offsets = np.array([*range(0, last, self.seed_words), last], np.uint32)
            parts = kmers.take(offsets[:, None] + positions, mode="clip")
            return ((2 * offsets + 1) @ parts).astype(np.int32) * (
                positions + last < len(kmers)
            )

        contexts = hash_runs(self.context_words)
        passages = hash_runs(self.min_words)
        # A run of one repeated word would yield a seed at every position; keep one per window.
        keep_mask = np.ones(len(positions), bool)
        keep_mask[1:] = (passages[1:] != passages[:-1]) | (passages[1:] == _TRUNCATED)
        keep_mask[1:] |= positions[1:] // self.window != positions[:-1] // self.window
        columns = (
            kmers[positions].view(np.int64),
            positions.astype(np.int32),
            contexts,
            passages,
        )
        return tuple(values[keep_mask] for values in columns)

    def chains(self, anchors: list[list[int]]) -> list[list[Anchor]]:
        return [
            chain
            for chain in find_collinear_chains(map(Anchor._make, anchors), self.max_gap)
            if max(anchor.x + anchor.length for anchor in chain) - chain[0].x
            >= self.min_span
        ]

    def align(
        self, chain: list[list[int]], excerpt: dict, source: dict, within_document: bool
    ) -> tuple[list[tuple], list[tuple[int, int]]]:
        """Return a chain's passages of at least ``min_words`` and its divergent runs (hash, start).

        ``excerpt`` and ``source`` hold the ``start`` and ``words`` around the chain's two sides.
        """
        dx, dy = excerpt["start"], source["start"]
        sides = [
            np.frombuffer(side["words"], WORD_TYPE).tolist()
            for side in (excerpt, source)
        ]
        anchors = (Anchor(x - dx, y - dy, length) for x, y, length in chain)
        in_bounds = [a for a in anchors if a.x < len(sides[0]) and a.y < len(sides[1])]
        exact_matches = find_exact_matches(
            (a for a in in_bounds if a.length == self.context_words), *sides
        )
        starts = self._parting_starts(exact_matches, sides[0])
        divergent_runs = [
            (_hash_word_run(excerpt["words"], x, self.min_words), x + dx)
            for x in starts
        ]
        if within_document:
            return [], divergent_runs

        alignments = align_chain(in_bounds, *sides, self.min_similarity)
        alignments += [
            match
            for match in exact_matches
            if not any(
                p.x_start <= match.x_start and match.x_end <= p.x_end
                for p in alignments
            )
        ]
        passages = [
            (p.x_start + dx, p.x_end + dx, p.y_start + dy, p.y_end + dy, p.similarity)
            for p in alignments
            if p.x_end - p.x_start >= self.min_words
        ]
        return passages, divergent_runs

    def fuzzy_chains(self, anchors: list[list[int]]) -> list[list[Anchor]]:
        return find_collinear_chains(map(Anchor._make, anchors), self.max_gap)

    def align_fuzzy(
        self, chain: list[list[int]], excerpt: dict, source: dict
    ) -> list[tuple]:
        """Return passages covering all of a chain's anchors, each known to be part of a passage."""
        dx = excerpt["start"]
        dy = source["start"]
        fuzzy = self.fuzzy
        sides = [
            np.frombuffer(side["words"], WORD_TYPE).tolist()
            for side in (excerpt, source)
        ]
        anchors = (Anchor(x - dx, y - dy, length) for x, y, length in chain)
        in_bounds = [a for a in anchors if a.x < len(sides[0]) and a.y < len(sides[1])]
        alignments = align_chain(in_bounds, *sides, self.min_similarity)
        alignments = [p for p in alignments if p.x_end - p.x_start >= self.min_words]
        for run, (x, *_) in find_exact_matches(in_bounds, *sides).items():
            if not any(
                p.x_start <= run.x_start and run.x_end <= p.x_end for p in alignments
            ):
                if passage := fuzzy.passage_through(
                    *sides, x, x + run.y_start - run.x_start
                ):
                    alignments.append(passage)
        return [
            (p.x_start + dx, p.x_end + dx, p.y_start + dy, p.y_end + dy, p.similarity)
            for p in alignments
        ]

    def _parting_starts(
        self, exact_matches: dict[Passage, list[int]], words: list[int]
    ) -> set[int]:
        """Return starts of ``min_words`` runs that extend beyond their first seed's exact match."""
        starts = set()
        for match, seeds in exact_matches.items():
            first, last = max(seeds[0] - self.window + 1, 0), seeds[-1]
            kmers = [
                words[x : x + self.seed_words] for x in range(last, last + self.window)
            ]
            # A seed that repeats within a window also represents those later occurrences.
            if kmers[0] in kmers[1:]:
                last += self.window - 1
            stop = min(last, len(words) - self.min_words) + 1
            starts.update(range(first, min(match.x_start, stop)))
            starts.update(range(max(first, match.x_end - self.min_words + 1), stop))
        return starts


def find_repeated_passages(
    docs: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Return one row for each passage that also appears in a document with a smaller id.

    The columns are ``doc_id``, ``start_word``, ``end_word``, ``source_doc_id``,
    ``source_start_word``, ``source_end_word`` and ``similarity``. Word offsets are zero-based and
    end-exclusive. Passages may overlap if their parts first occur in different documents.

    Every word of an exact repeat of ``min_words`` is covered by a passage. A fuzzy repeat spans at
    least ``min_words`` in both documents and starts and ends with matching words. It is reported
    regardless of edit positions or which earlier document contains it, but heavily edited ends may
    be trimmed. Repeats within one document are not reported.

    Texts are never truncated; null, empty and short texts yield no passages. Rows with a null id
    are ignored. Rows that share an id are treated as one document, and each chain is aligned
    against one of its texts. Empty input returns no rows.
    """
    spark = docs.sparkSession
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", sanitized_text().alias("text")
    )
    with short_lived_shuffles(spark):
        seeded_passages = materialize_result(
            spark, partial(_find_seeded_passages, texts, search)
        )
        fuzzy_passages = _find_fuzzy_passages(texts, seeded_passages, search)
    source = F.struct(
        "source_doc_id", "source_start_word", "source_end_word", "similarity"
    )
    pair_window = Window.partitionBy("doc_id", "source_doc_id")
    ordered_window = pair_window.orderBy("start_word", F.desc("end_word"), source)
    covered_end = F.max("end_word").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        seeded_passages.unionByName(fuzzy_passages)
        .withColumn("covered", F.coalesce(covered_end, F.lit(0)))
        .filter("end_word > covered")
        .groupBy("doc_id", "start_word", "end_word")
        .agg(F.min(source).alias("earliest"))
        .select("doc_id", "start_word", "end_word", "earliest.*")
    )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove passages found by ``find_repeated_passages`` from ``text``, preserving all rows."""
    id_col = temp_column_name()
    spans_col = temp_column_name()
    ranges = F.sort_array(F.collect_set(F.array("start_word", "end_word")))
    doc_spans = pinned(
        passages.groupBy(F.col("doc_id").alias(id_col)).agg(ranges.alias(spans_col))
    )
    remove_udf = make_row_udf(docs.sparkSession, _remove_word_ranges, "string")
    has_spans = F.col(spans_col).isNotNull()
    deduped_text = F.when(
        has_spans, remove_udf(F.when(has_spans, sanitized_text()), spans_col)
    ).otherwise(F.col("text"))
    joined = docs.join(doc_spans, F.col("doc_id") == F.col(id_col), "left")
    return with_text(joined, deduped_text).drop(id_col, spans_col)


def _find_seeded_passages(texts: DataFrame, search: PassageSearch) -> DataFrame:
    """Find passages from minimizer seeds. The result covers every exact repeat."""
    spark = texts.sparkSession
    chain_udf = make_row_udf(spark, search.chains, "array<array<array<int>>>")
    chains = pinned(
        _find_anchors(texts, search)
        .groupBy("doc_id", "source_doc_id")
        .agg(
            F.collect_set(F.array("x", "y", "length")).alias("anchors"),
            (F.max(F.col("x") + F.col("length")) - F.min("x")).alias("span"),
        )
        .filter(F.col("span") >= search.min_span)
        .select("doc_id", "source_doc_id", chain_udf("anchors").alias("chains"))
        .select("doc_id", "source_doc_id", F.explode("chains").alias("chain"))
        .withColumn("chain_id", F.monotonically_increasing_id())
    )
    align_udf = make_row_udf(spark, search.align, _ALIGNMENT_SCHEMA)
    alignment = align_udf(
        "chain", "excerpt", "source", F.col("doc_id") == F.col("source_doc_id")
    )
    excerpts = _extract_excerpts(
        _words(texts), chains, search.min_words, search.window, sized_like=texts
    )
    aligned = pinned(
        chains.join(excerpts, "chain_id")
        .select("doc_id", "source_doc_id", alignment.alias("alignment"))
        .select("doc_id", "source_doc_id", "alignment.*")
        .select("doc_id", "source_doc_id", F.inline(F.arrays_zip("passage", "parting")))
    )
    passages = aligned.select("doc_id", "source_doc_id", "passage.*").filter(
        "end_word IS NOT NULL"
    )
    divergent_runs = aligned.select("doc_id", "parting.*").filter("run IS NOT NULL")
    return passages.unionByName(
        _find_shared_divergent_runs(divergent_runs, passages, search.min_words)
    )


def _find_anchors(texts: DataFrame, search: PassageSearch) -> DataFrame:
    """Find matches of ``length`` words at ``x`` in ``doc_id`` and ``y`` in ``source_doc_id``.

    A seed's first occurrence may be a common phrase in an unrelated text. If the ``context`` or
    ``passage`` hash differs from that of the first occurrence, the seed is therefore also matched
    to the first occurrence of that longer run. Within a document, only full context matches are
    kept, as they are needed to find divergent runs.
    """
    schema = "seed array<bigint>, x array<int>, context array<int>, passage array<int>"
    seeds_udf = make_row_udf(texts.sparkSession, search.seeds, schema)
    seeds = pinned(
        texts.select("doc_id", seeds_udf("text").alias("seeds"))
        .select("doc_id", "seeds.*")
        .select("doc_id", F.inline(F.arrays_zip("seed", "x", "context", "passage")))
    )
    repeats = pinned(_with_first_occurrence(seeds, "seed"))
    differing = F.array(
        *(F.nullif(run, F.col(f"first.{run}")) for run in ("context", "passage"))
    )
    runs = F.array_remove(F.array_compact(differing), _TRUNCATED)
    mismatched = pinned(repeats.withColumn("run", F.explode(runs)).drop("first"))
    rematched = _with_first_occurrence(mismatched, "seed", "run").drop("run")

    same_context = (F.col("context") != _TRUNCATED) & (
        F.col("context") == F.col("first.context")
    )
    length = F.when(same_context, search.context_words).otherwise(search.seed_words)
    return (
        repeats.unionByName(rematched)
        .filter((F.col("doc_id") != F.col("first.doc_id")) | same_context)
        .withColumns({"source_doc_id": F.col("first.doc_id"), "y": F.col("first.x")})
        .select("doc_id", "source_doc_id", "x", "y", length.alias("length"))
    )


def _with_first_occurrence(seeds: DataFrame, *key: str) -> DataFrame:
    """Join later seeds to their ``first`` occurrence, for keys found in multiple documents."""
    occurrence = F.struct("doc_id", "x", *seeds.drop("doc_id", "x", *key).columns)
    bounds = seeds.groupBy(*key).agg(
        F.min(occurrence).alias("first"), F.max("doc_id").alias("last")
    )
    repeated = pinned(
        bounds.filter(F.col("first.doc_id") != F.col("last")).drop("last")
    )
    return lookup(seeds, repeated, key, spread_by="doc_id").filter(
        occurrence != F.col("first")
    )


def _find_shared_divergent_runs(
    divergent_runs: DataFrame, passages: DataFrame, length: int
) -> DataFrame:
    """Build passages from divergent runs that occur in an earlier document and are uncovered."""
    runs = (
        _with_first_occurrence(divergent_runs, "run")
        .filter("doc_id != first.doc_id")
        .select(
            "doc_id",
            F.col("x").alias("start_word"),
            F.col("first.doc_id").alias("source_doc_id"),
            (F.col("first.x") - F.col("x")).alias("diagonal"),
        )
    )
    start = F.col("start_word")
    end = F.col("end_word")
    diagonal = F.col("diagonal")
    known_end = F.max(end).over(Window.partitionBy("doc_id").orderBy(start))
    diagonal_key = "doc_id", "source_doc_id", "diagonal"
    island_id = start - F.dense_rank().over(
        Window.partitionBy(*diagonal_key).orderBy(start)
    )
    return (
        runs.unionByName(
            passages.select("doc_id", start, end), allowMissingColumns=True
        )
        .withColumn("known_end", F.coalesce(known_end, F.lit(0)))
        .filter(diagonal.isNotNull() & (start + length > F.col("known_end")))
        .withColumn("streak", island_id)
        .groupBy(*diagonal_key, "streak")
        .agg(
            F.min(start).alias("start_word"), (F.max(start) + length).alias("end_word")
        )
        .withColumns(
            {"source_start_word": start + diagonal, "source_end_word": end + diagonal}
        )
        .withColumn("similarity", F.lit(1.0))
        .select(passages.columns)
    )


def _find_fuzzy_passages(
    texts: DataFrame, known: DataFrame, search: PassageSearch
) -> DataFrame:
    """Find passages from the short seeds that no ``known`` passage covers."""
    spark, fuzzy = texts.sparkSession, search.fuzzy
    ranges = F.collect_set(F.array("start_word", "end_word")).alias("known")
    ranges_by_doc = pinned(known.groupBy("doc_id").agg(ranges))
    annotated_docs = pinned(_words(texts).join(ranges_by_doc, "doc_id", "left"))
    chain_udf = make_row_udf(spark, search.fuzzy_chains, "array<array<array<int>>>")
    chains = pinned(
        _find_fuzzy_anchors(annotated_docs, fuzzy)
        .groupBy("doc_id", "source_doc_id")
        .agg(F.collect_set("anchor").alias("anchors"))
        .select("doc_id", "source_doc_id", chain_udf("anchors").alias("chains"))
        .select("doc_id", "source_doc_id", F.explode("chains").alias("chain"))
        .withColumn("chain_id", F.monotonically_increasing_id())
    )
    align_udf = make_row_udf(spark, search.align_fuzzy, _PASSAGES_SCHEMA)
    return (
        chains.join(
            _extract_excerpts(annotated_docs.drop("known"), chains, fuzzy.reach),
            "chain_id",
        )
        .select(
            "doc_id",
            "source_doc_id",
            align_udf("chain", "excerpt", "source").alias("passages"),
        )
        .select("doc_id", "source_doc_id", F.inline("passages"))
    )


def _find_fuzzy_anchors(annotated_docs: DataFrame, fuzzy: FuzzySearch) -> DataFrame:
    """Return an ``anchor`` for each uncovered (``open``) short seed that is part of a passage.

    The combined context of all seeds can be many times larger than the corpus. Tiles are
    therefore compared in multiple passes, with only one pass's data on disk at a time.
    """
    n_words = (
        annotated_docs.agg(F.sum(F.length("words"))).first()[0] or 0
    ) // WORD_TYPE.itemsize
    occurrences = pinned(
        _replicate_to_tiles(
            _find_shared_seed_occurrences(annotated_docs, n_words, fuzzy)
        )
    )

    words_per_pass = max(CORPORA_PER_PASS * n_words, MIN_WORDS_PER_PASS)
    n_passes = max(1, ceil(occurrences.count() * 2 * fuzzy.reach / words_per_pass))
    pass_id = F.pmod(F.xxhash64("seed", "tile"), F.lit(n_passes))
    return union_all(
        pinned(
            _match_occurrences(
                occurrences.filter(pass_id == i), annotated_docs.drop("known"), fuzzy
            )
        )
        for i in range(n_passes)
    )


def _find_shared_seed_occurrences(
    annotated_docs: DataFrame, n_words: int, fuzzy: FuzzySearch
) -> DataFrame:
    """Return every occurrence of the short seeds that start an uncovered match.

    A first pass over all seeds identifies candidates. Occurrences are then prefiltered against
    them, so the aggregation and join that confirm the candidates shuffle few irrelevant rows.
    """
    candidate_filter = HashSieve.of(
        pinned(find_candidate_seeds(annotated_docs, n_words, fuzzy)), "fingerprint"
    )
    schema = "x array<int>, seed array<bigint>, open array<boolean>, before array<int>"
    filter_udf = make_row_udf(
        annotated_docs.sparkSession, fuzzy.sifted_seeds, schema, candidate_filter
    )
    candidates = pinned(
        annotated_docs.select("doc_id", filter_udf("words", "known").alias("seeds"))
        .select("doc_id", "seeds.*")
        .select("doc_id", F.inline(F.arrays_zip("x", "seed", "open", "before")))
    )
    shared_seeds = pinned(
        candidates.groupBy("seed")
        .agg(
            F.count("*").alias("n_places"),
            F.count_if("open").alias("n_open"),
            (F.min("doc_id") < F.max(F.when(F.col("open"), F.col("doc_id")))).alias(
                "repeated"
            ),
            ((F.min("before") != F.max("before")) | (F.min("before") == 0)).alias(
                "starts"
            ),
        )
        .filter("repeated AND starts")
        .drop("repeated", "starts")
    )
    return lookup(candidates, shared_seeds, "seed", spread_by="doc_id")


def _match_occurrences(
    places: DataFrame, words: DataFrame, fuzzy: FuzzySearch
) -> DataFrame:
    """Return an ``anchor`` for each pair of seed occurrences in a tile that share a passage."""
    pair_schema = places.selectExpr(
        "doc_id", "x", "doc_id AS source_doc_id", "x AS y"
    ).schema
    anchor = F.array("x", "y", F.lit(fuzzy.seed_words))
    return (
        _surroundings(places, words, fuzzy)
        .select("seed", "tile", "doc_id", "x", "open", "is_source", "before", "words")
        .repartition("seed", "tile")
        .sortWithinPartitions(
            "seed", "tile", "doc_id", "x", "open", "is_source", "before", "words"
        )
        .mapInArrow(partial(_find_matching_pairs, fuzzy), pair_schema)
        .select("doc_id", "source_doc_id", anchor.alias("anchor"))
    )


def _find_matching_pairs(
    fuzzy: FuzzySearch, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in _iter_complete_tiles(batches):
        if pairs := fuzzy.tile_matches(tiles):
            columns = [tiles.flatten().field(name) for name in ("doc_id", "x")]
            pair_columns = [
                column.take(list(side)) for side in zip(*pairs) for column in columns
            ]
            yield pa.record_batch(pair_columns, ["doc_id", "x", "source_doc_id", "y"])


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.ListArray]:
    """Group sorted occurrences into one list per tile across batch boundaries, yielding chunks."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_arrays([*pending, batch.to_struct_array()])
        seeds, tiles = (rows.field(name).to_numpy() for name in ("seed", "tile"))
        starts = np.append(
            True, (seeds[1:] != seeds[:-1]) | (tiles[1:] != tiles[:-1])
        ).nonzero()[0]
        for first in range(0, len(starts) - 1, TILES_AT_ONCE):
            yield pa.ListArray.from_arrays(
                starts[first : first + TILES_AT_ONCE + 1], rows
            )
        pending = [rows[starts[-1] :]]
    for rows in pending:
        yield pa.ListArray.from_arrays([0, len(rows)], rows)


def _surroundings(places: DataFrame, words: DataFrame, fuzzy: FuzzySearch) -> DataFrame:
    """Add the zero-padded context ``words`` around each seed occurrence in ``places``."""
    offset = F.col("x") * WORD_TYPE.itemsize
    radius = fuzzy.reach * WORD_TYPE.itemsize
    left = F.col("words").substr(
        F.greatest(offset - radius, F.lit(0)) + 1, F.least(offset, F.lit(radius))
    )
    right = F.col("words").substr(offset + 1, F.lit(radius))
    pad = F.lit(bytes(1))
    return (
        lookup(places, words, "doc_id", spread_by="x")
        .filter(offset < F.length("words"))
        .withColumn(
            "words", F.concat(F.lpad(left, radius, pad), F.rpad(right, radius, pad))
        )
    )


def _replicate_to_tiles(places: DataFrame) -> DataFrame:
    """Replicate a seed's occurrences so each (``open``, source) pair falls in one ``tile``."""
    height, width = (
        F.ceil(F.col(count) / PLACES_PER_TILE) for count in ("n_places", "n_open")
    )
    row, column = (F.pmod(F.xxhash64("doc_id", "x"), size) for size in (height, width))
    source_tiles = F.sequence(row * width, (row + 1) * width - 1)
    open_tiles = F.sequence(column, column + (height - 1) * width, width)
    tiles = F.when(F.col("open"), F.array_union(source_tiles, open_tiles)).otherwise(
        source_tiles
    )
    return (
        places.withColumn("tile", F.explode(tiles))
        .withColumn("is_source", F.floor(F.col("tile") / width) == row)
        .withColumn("open", F.col("open") & (F.col("tile") % width == column))
    )


def _words(texts: DataFrame) -> DataFrame:
    pack_udf = make_row_udf(
        texts.sparkSession, partial(packed_words, WORD_TYPE), "binary"
    )
    return texts.select("doc_id", pack_udf("text").alias("words"))


def _extract_excerpts(
    words: DataFrame,
    chains: DataFrame,
    margin: int,
    window: int = 0,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Extract the words around each chain from its document (``excerpt``) and its ``source``."""

    def build_request(id_col: str, axis: int) -> Column:
        start = F.greatest(F.col("chain")[0][axis] - margin, F.lit(0))
        last_anchor = F.element_at("chain", -1)
        return F.struct(
            F.col(id_col).alias("doc_id"),
            F.lit(axis).alias("axis"),
            start.alias("start"),
            (last_anchor[axis] + last_anchor[2] + window + margin - start).alias(
                "count"
            ),
        )

    sides = F.array(build_request("doc_id", 0), build_request("source_doc_id", 1))
    requests = pinned(chains.select("chain_id", F.inline(sides)))
    word_size = WORD_TYPE.itemsize
    excerpt_words = F.col("words").substr(
        F.col("start") * word_size + 1, F.col("count") * word_size
    )
    return (
        lookup(requests, words, "doc_id", spread_by="chain_id", sized_like=sized_like)
        .select(
            "chain_id",
            "axis",
            F.struct("start", excerpt_words.alias("words")).alias("side"),
        )
        .groupBy("chain_id")
        .agg(
            F.max(F.when(F.col("axis") == 0, F.col("side"))).alias("excerpt"),
            F.max(F.when(F.col("axis") == 1, F.col("side"))).alias("source"),
        )
    )


def _hash_word_run(packed: bytes, start: int, length: int) -> int:
    word_size = WORD_TYPE.itemsize
    return (
        xxh3_64_intdigest(packed[word_size * start : word_size * (start + length)]) >> 1
    )


def _remove_word_ranges(text: str | None, ranges: list[list[int]] | None) -> str | None:
    """Remove the words in the sorted ``ranges`` from ``text``, with their trailing whitespace."""
    if text is None:
        return None
    starts = [word.start() for word in re.finditer(r"\S+", text, re.ASCII)]
    segments, cursor = [], 0
    for bounds in ranges:
        start, end = (
            starts[word] if word < len(starts) else len(text) for word in bounds
        )
        segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return "".join([*segments, text[cursor:]])
