"""Map between a large dimension's IDs and surrogate keys without shuffling the referencing rows.

Surrogate keys are generated in ID order, so within a block of 64 consecutive IDs a key can usually
be derived from the ID's rank. A single bitmap row then encodes the whole block. Out-of-order keys
take additional rows, so the mapping is exact for any distribution of IDs and keys.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallbook.functions.bits import bit_mask, bit_rank, block_index, has_bit
from stallbook.operators.sizing import fits_broadcast
from stallbook.sources.scratch import pinned


@dataclass(frozen=True)
class PackedKeys:
    """A bitmap-encoded mapping between IDs and surrogate keys.

    In each row of ``runs``, ``_ids`` is the bitmap of IDs in ``_block``, and ``_ranks`` is the
    bitmap of ranks whose key equals ``_base`` plus that rank.
    """

    runs: DataFrame
    id_column: str
    key: str

    @classmethod
    def of(cls, mapping_df: DataFrame, id_column: str, key: str) -> "PackedKeys":
        """Pack a mapping table whose integer IDs and surrogate keys are both unique."""
        block_window = Window.partitionBy("_block")
        id_value = F.col(id_column)
        rank = F.col("_rank")
        runs_df = (
            mapping_df.dropna(subset=id_column)
            .withColumn("_block", block_index(id_value))
            .withColumn("_rank", F.row_number().over(block_window.orderBy(id_value)))
            .withColumn("_ids", F.bit_or(bit_mask(id_value)).over(block_window))
            .groupBy("_block", "_ids", (F.col(key) - rank).alias("_base"))
            .agg(F.bit_or(bit_mask(rank)).alias("_ranks"))
        )
        return cls(pinned(runs_df), id_column, key)

    @classmethod
    def if_useful(
        cls, probe_df: DataFrame, mapping_df: DataFrame, id_column: str, key: str
    ) -> "PackedKeys | None":
        """Return the packed mapping if it can be broadcast and neither input can, else None."""
        if fits_broadcast(mapping_df) or fits_broadcast(probe_df):
            return None
        packed_keys = cls.of(mapping_df, id_column, key)
        return packed_keys if fits_broadcast(packed_keys.runs) else None

    def with_keys(self, df: DataFrame) -> DataFrame:
        """Add the surrogate key for each row's ID, or null if the ID is null or unmatched."""
        id_value = F.col(self.id_column)
        id_bitmap = F.col("_ids")
        rank = bit_rank(id_bitmap, id_value)
        is_in_run = has_bit(id_bitmap, id_value) & has_bit(F.col("_ranks"), rank)
        same_block = block_index(id_value) == F.col("_block")
        joined_df = df.join(F.broadcast(self.runs), same_block & is_in_run, "left")
        return joined_df.select(*df.columns, (F.col("_base") + rank).alias(self.key))

    def with_ids(self, df: DataFrame) -> DataFrame:
        """Add the ID for each row's surrogate key, or null if the key is null or unmatched."""
        key_value = F.col(self.key)
        base = F.col("_base")
        id_bitmap = F.col("_ids")
        key_blocks = F.sequence(
            block_index(base + 1), block_index(base + F.bit_count(id_bitmap))
        )
        bit_offsets = F.filter(
            F.sequence(F.lit(0), F.lit(63)), lambda offset: has_bit(id_bitmap, offset)
        )
        runs_df = self.runs.withColumn(
            "_places", bit_offsets.cast("array<tinyint>")
        ).withColumn("_key_block", F.explode(key_blocks))
        rank = key_value - base
        is_in_run = rank.between(1, 64) & has_bit(F.col("_ranks"), rank)
        same_block = block_index(key_value) == F.col("_key_block")
        joined_df = df.join(F.broadcast(runs_df), same_block & is_in_run, "left")
        bit_offset = F.element_at("_places", rank.cast("int"))
        return joined_df.select(
            *df.columns, (64 * F.col("_block") + bit_offset).alias(self.id_column)
        )
