"""Statistical phasing: estimate whether two LoF variants that a sample carries in a gene are in trans.

Unphased calls do not determine an individual's phase, but it can be inferred from the cohort: variants
in cis tend to co-occur, and variants in trans do not. Haplotype frequencies are estimated by expectation
maximisation (Excoffier and Slatkin, 1995) from each pair's 3x3 genotype contingency table.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bit_or,
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from genetally.cluster import run_concurrently, materialize, repartition_by_keys
from genetally.functions.general import alias_columns, bit_mask
from genetally.functions.genotype import HET, HOM_ALT
from genetally.genome import GENE_KEY
from genetally.operators.calls import has_gt_class
from genetally.operators.counts import GENE_SAMPLE_KEY, LofTable
from genetally.operators.joins import Lookup

EM_STEPS = 20
TILE_VARIANTS = 256

# Stored genotype classes, keyed by column name suffix. Hom-ref (suffix 0) counts are derived by subtraction.
_GT_CLASSES = {"1": HET, "2": HOM_ALT, "m": None}

_WORD_BITS = 64


def estimate_phase(table: LofTable, *, tile_variants: int = TILE_VARIANTS) -> DataFrame:
    """Estimate the trans probability `p_trans` for each variant pair in a gene with a double-het sample.

    The table's calls should be materialized, since they are read several times.
    """
    pairs, (bitmaps, totals) = run_concurrently(
        table.calls.sparkSession,
        lambda: materialize(
            _find_double_het_pairs(_build_het_tiles(table.calls, tile_variants)),
            "double-hets",
        ),
        lambda: _build_class_bitmaps(table),
    )
    joint_counts = _with_hom_ref_counts(
        table.samples.with_size(_count_joint_genotypes(pairs, bitmaps, totals))
    )
    estimate_cols = alias_columns(
        n_double_het=col("n11"), p_trans=F.round(_estimate_trans_probability(), 6)
    )
    return joint_counts.select(
        "gene_symbol",
        *_order_variant_pair("variant_a", "variant_b"),
        "chrom",
        *estimate_cols,
    )


def _order_variant_pair(*variant_ids: str) -> list[Column]:
    return alias_columns(
        variant_a=least(*variant_ids), variant_b=greatest(*variant_ids)
    )


def _build_het_tiles(calls: DataFrame, tile_variants: int) -> DataFrame:
    """Hash the het calls of each gene and sample into `n_tiles` tiles of about `tile_variants` variants.

    Groups with a single het call are dropped. `sites` lists a tile's positions, each with its variant `ids`.
    """
    hets = calls.where(has_gt_class(HET)).select(*GENE_SAMPLE_KEY, "variant_id", "pos")
    multi_hets = hets.groupBy(*GENE_SAMPLE_KEY).count().where(col("count") > 1)
    tile_counts = Lookup.stored(
        multi_hets.select(
            *GENE_SAMPLE_KEY, ceil(col("count") / tile_variants).alias("n_tiles")
        ),
        "het-tiles",
    )
    return (
        tile_counts.join(hets, GENE_SAMPLE_KEY, spread_by="variant_id")
        .groupBy(
            *GENE_SAMPLE_KEY,
            "n_tiles",
            pmod(xxhash64("variant_id"), "n_tiles").alias("tile"),
            "pos",
        )
        .agg(sort_array(collect_list("variant_id")).alias("ids"))
        .groupBy(*GENE_SAMPLE_KEY, "n_tiles", "tile")
        .agg(sort_array(collect_list(struct("pos", "ids"))).alias("sites"))
    )


def _find_double_het_pairs(tiles: DataFrame) -> DataFrame:
    """Return distinct pairs of variants at different positions in a gene that are both het in some sample.

    Positions are compared before variant ids are exploded, so only valid pairs are generated. Each
    pair of a sample's tiles gets its own row, which avoids skew from samples with many het calls.
    Tile pairs are deduplicated across samples so that each is exploded only once.
    """
    join_keys = [*GENE_SAMPLE_KEY, "first", "second"]
    left_tiles = tiles.select(
        *GENE_SAMPLE_KEY, "tile", explode(sequence("tile", col("n_tiles") - 1)), "sites"
    )
    right_tiles = tiles.select(
        *GENE_SAMPLE_KEY, explode(sequence(lit(0), "tile")), "tile", "sites"
    )
    tile_pairs = left_tiles.toDF(*join_keys, "ones").join(
        right_tiles.toDF(*join_keys, "others").hint("merge"), join_keys
    )
    return (
        repartition_by_keys(
            tile_pairs.select(*GENE_KEY, "ones", "others").distinct(), "ones", "others"
        )
        .withColumn("one", explode("ones"))
        .withColumn("other", explode("others"))
        .where(col("one.pos") != col("other.pos"))
        .withColumn("one_id", explode("one.ids"))
        .withColumn("other_id", explode("other.ids"))
        .select(*GENE_KEY, *_order_variant_pair("one_id", "other_id"))
        .distinct()
    )


def _build_class_bitmaps(table: LofTable) -> tuple[Lookup, Lookup]:
    """Build genotype class bitmaps per variant and 64-sample `word`, and the `totals` per variant."""
    col_pos = col("col_pos")
    sample_bit = bit_mask(col_pos)
    sample_order = Lookup.stored(table.samples.order(), "sample-order")
    words = (
        sample_order.join(
            table.calls, [*table.samples.list_key, "s"], spread_by="variant_id"
        )
        .groupBy("variant_id", floor(col_pos / _WORD_BITS).alias("word"))
        .agg(
            *(
                bit_or(when(has_gt_class(gt_class), sample_bit).otherwise(0)).alias(
                    f"in{i}"
                )
                for i, gt_class in _GT_CLASSES.items()
            )
        )
    )
    bitmaps = Lookup.stored(words, "class-bitmaps")
    class_counts = (F.sum(bit_count(f"in{i}")).alias(f"n{i}") for i in _GT_CLASSES)
    totals = struct(count("*").alias("n_words"), "variant_id", *class_counts).alias(
        "totals"
    )
    return bitmaps, Lookup.stored(
        bitmaps.table.groupBy("variant_id").agg(totals), "class-totals"
    )


def _count_joint_genotypes(
    pairs: DataFrame, bitmaps: Lookup, totals: Lookup
) -> DataFrame:
    """Compute each pair's marginal totals `a1`, `b1`, ... and joint counts `n11`, `n12`, ..., `nmm`.

    The variant with fewer bitmap words becomes `variant_a`, and only those words are looked up for
    `variant_b`, so the cost of pairing a rare variant with a common one scales with the rare one.
    """
    pairs = totals.select(variant_a="variant_id", a="totals").join(
        pairs, ["variant_a"], spread_by="variant_b"
    )
    pairs = totals.select(variant_b="variant_id", b="totals").join(
        pairs, ["variant_b"], spread_by="variant_a"
    )
    sides = {"a": least("a", "b"), "b": greatest("a", "b")}
    ordered_pairs = pairs.select(
        *GENE_KEY,
        *(
            variant["variant_id"].alias(f"variant_{side}")
            for side, variant in sides.items()
        ),
        *(
            variant[f"n{i}"].alias(f"{side}{i}")
            for side, variant in sides.items()
            for i in _GT_CLASSES
        ),
    )

    def select_bitmaps(side: str) -> Lookup:
        aliases = {f"variant_{side}": "variant_id"} | {
            f"{side}_in{i}": f"in{i}" for i in _GT_CLASSES
        }
        return bitmaps.select("word", **aliases)

    words = select_bitmaps("a").join(
        repartition_by_keys(ordered_pairs, "variant_a", "variant_b"),
        ["variant_a"],
        spread_by="variant_b",
    )
    words = select_bitmaps("b").join(
        words, ["variant_b", "word"], spread_by="variant_a"
    )
    intersections = {
        f"n{i}{j}": col(f"a_in{i}").bitwiseAND(col(f"b_in{j}"))
        for i, j in product(_GT_CLASSES, repeat=2)
    }
    return words.groupBy(*ordered_pairs.columns).agg(
        *(F.sum(bit_count(bits)).alias(name) for name, bits in intersections.items())
    )


def _with_hom_ref_counts(joint_counts: DataFrame) -> DataFrame:
    """Derive the counts of samples that are hom-ref at one or both variants from the marginal totals."""

    def subtract_from_total(total: str, *parts: str) -> Column:
        return col(total) - sum(map(col, parts))

    hom_ref_b = {
        f"n{i}0": subtract_from_total(f"a{i}", *(f"n{i}{j}" for j in _GT_CLASSES))
        for i in _GT_CLASSES
    }
    hom_ref_a = {
        f"n0{j}": subtract_from_total(f"b{j}", *(f"n{i}{j}" for i in _GT_CLASSES))
        for j in _GT_CLASSES
    }
    return joint_counts.withColumns(hom_ref_b | hom_ref_a).withColumn(
        "n00",
        subtract_from_total("n_samples", *(f"a{i}" for i in _GT_CLASSES), *hom_ref_a),
    )


def _estimate_trans_probability() -> Column:
    """Estimate the fraction of double hets in trans with `EM_STEPS` EM iterations, starting from 0.5."""

    def count_known_haplotypes(i: int, j: int) -> Column:
        return 2 * col(f"n{i}{j}") + col(f"n{i}1") + col(f"n1{j}")

    def em_step(p_trans: Column, _: Column) -> Column:
        n_trans = p_trans * col("n11")
        n_cis = (1 - p_trans) * col("n11")
        trans_weight = (count_known_haplotypes(2, 0) + n_trans) * (
            count_known_haplotypes(0, 2) + n_trans
        )
        cis_weight = (count_known_haplotypes(2, 2) + n_cis) * (
            count_known_haplotypes(0, 0) + n_cis
        )
        return trans_weight / (trans_weight + cis_weight)

    return aggregate(sequence(lit(1), lit(EM_STEPS)), lit(0.5), em_step)
