"""Raw per-sample VCF fields for the LoF pairs, retained so that they can be reviewed without re-importing.

The data is dense, so it keeps the layout of the VCF line: each row holds the fields of one block of adjacent
columns, and sample ids are stored once per sample list. Removing a sample sets its field to null.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    inline,
    isnotnull,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from genetally.functions import vcf
from genetally.functions.general import let, alias_columns
from genetally.functions.genotype import gt_class
from genetally.operators.joins import Lookup

BLOCK_COLUMNS = 1024

_BLOCK_KEY = ["chrom", "roster", "block"]


@dataclass(frozen=True)
class Entries:
    """`tiles` holds each pair's `format` and `fields` per `block`. `columns` maps column positions to samples."""

    tiles: DataFrame
    columns: DataFrame

    @classmethod
    def of(
        cls, pairs: DataFrame, context_columns: Sequence[str], columns: DataFrame
    ) -> "Entries":
        """Build entries from pairs with their VCF line's `format` and `sample_text`, and the sample columns to use."""

        def split_into_blocks(fields: Column) -> Column:
            starts = sequence(lit(1), size(fields), lit(BLOCK_COLUMNS))
            return when(
                isnotnull(fields),
                transform(starts, lambda start: F.slice(fields, start, BLOCK_COLUMNS)),
            )

        blocks = posexplode(let(split("sample_text", "\t"), split_into_blocks)).alias(
            "block", "fields"
        )
        return cls(pairs.select(*context_columns, "roster", "format", blocks), columns)

    @property
    def parts(self) -> dict[str, DataFrame]:
        return {"entry_tiles": self.tiles, "entry_columns": self.columns}

    def where(self, pair_condition: Column) -> "Entries":
        return Entries(self.tiles.where(pair_condition), self.columns)

    def of_samples(self, sample_filter: Callable[[DataFrame], DataFrame]) -> "Entries":
        """Keep the fields and columns of the samples that pass `sample_filter`, which filters a DataFrame on `s`."""
        columns = sample_filter(self.columns)
        fields = zip_with(
            "fields",
            "members",
            lambda field, sample_id: when(isnotnull(sample_id), field),
        )
        tiles = _with_sample_ids(self.tiles, columns).withColumn("fields", fields)
        return Entries(tiles.select(*self.tiles.columns), columns)

    def rows(self) -> DataFrame:
        """Explode to one row per pair and sample `s`, with the raw `field` and its `gt_class`, `dp` and `gq`."""
        cells = inline(
            arrays_zip(col("members").alias("s"), col("fields").alias("field"))
        )
        field = col("field")
        pair_columns = self.tiles.drop("roster", "block", "fields").columns
        parsed_columns = alias_columns(
            gt_class=gt_class(vcf.genotype(field)),
            **vcf.parse_depth_and_quality(field, col("format"))
        )
        return (
            _with_sample_ids(self.tiles, self.columns)
            .select(*pair_columns, cells)
            .dropna(subset="s")
            .select("*", *parsed_columns)
        )


def _with_sample_ids(tiles: DataFrame, columns: DataFrame) -> DataFrame:
    """Add `members`: the sample id, or null, for each of a tile's fields. Tiles with no samples are dropped."""

    def left_pad_with_nulls(sample: Column, index: Column) -> Column:
        previous_slot = coalesce(get("listed", index - 1)["slot"], lit(-1))
        return array_append(
            array_repeat(lit(None).cast("string"), sample["slot"] - previous_slot - 1),
            sample["s"],
        )

    col_pos = col("col_pos")
    position_columns = alias_columns(
        block=(col_pos / BLOCK_COLUMNS).cast("int"),
        slot=(col_pos % BLOCK_COLUMNS).cast("int"),
    )
    sorted_samples = sort_array(collect_list(struct("slot", "s"))).alias("listed")
    blocks = (
        columns.dropna(subset="s")
        .select("*", *position_columns)
        .groupBy(*_BLOCK_KEY)
        .agg(sorted_samples)
    )
    block_members = blocks.select(
        *_BLOCK_KEY, flatten(transform("listed", left_pad_with_nulls)).alias("members")
    )
    return Lookup.stored(block_members, "block-members").join(
        tiles, _BLOCK_KEY, spread_by="pos", stored=True
    )
