"""Track processed integer IDs for exact deduplication, using one bit or less per ID.

IDs are stored in 32,768-bit bitmaps, so a file's consecutive line numbers share one highly
compressible row. IDs may arrive in any order and be split across batches in any way.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLOCK, _BITS = "_block", "_bits"


@dataclass(frozen=True)
class SeenIdTracker:
    """Tracks the IDs seen in the ``number`` column for each value of the ``scope`` column."""

    rows: DataFrame
    scope: str
    number: str

    @classmethod
    def of(cls, df: DataFrame, scope_column: str, id_column: str) -> SeenIdTracker:
        buckets = df.groupBy(
            scope_column, F.bitmap_bucket_number(id_column).alias(_BLOCK)
        )
        bitmap = F.bitmap_construct_agg(F.bitmap_bit_position(id_column)).alias(_BITS)
        return cls(buckets.agg(bitmap), scope_column, id_column)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return rows that have not been seen yet, deduplicated by scope and ID."""
        bit_position = F.bitmap_bit_position(self.number).cast("int")
        hex_byte = F.hex(F.substr(_BITS, F.shiftright(bit_position, 3) + 1, F.lit(1)))
        is_seen = F.getbit(F.conv(hex_byte, 16, 10).cast("int"), bit_position % 8) == 1
        deduplicated_df = df.dropDuplicates([self.scope, self.number])
        bucketed_df = deduplicated_df.withColumn(
            _BLOCK, F.bitmap_bucket_number(self.number)
        )
        joined_df = bucketed_df.join(self.rows, [self.scope, _BLOCK], "left")
        return joined_df.filter(F.isnull(_BITS) | ~is_seen).select(*df.columns)

    def extended(self, df: DataFrame) -> SeenIdTracker:
        bitmaps_df = self.rows.unionByName(
            SeenIdTracker.of(df, self.scope, self.number).rows
        )
        merged_df = bitmaps_df.groupBy(self.scope, _BLOCK).agg(
            F.bitmap_or_agg(_BITS).alias(_BITS)
        )
        return replace(self, rows=merged_df)
