"""Builders for small test studies and VCF deliveries.

All samples, genes and genotypes are synthetic, and malformed text is intentional.
"""

import gzip
import math
import random
import struct
import zlib
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from genetally.functions.annotation import AnnotationFormat
from genetally.functions.consequence import DEFAULT_RANKS, AnnotationRules
from genetally.functions.vcf import FIXED_COLUMNS
from genetally.genome import CHROMOSOMES
from genetally.queries.annotation import STANDARD_FIELDS
from genetally.sources.tables import SCHEMAS

Tables = dict[str, list[dict]]

ANNOTATION_RULES = AnnotationRules(
    AnnotationFormat(tuple(STANDARD_FIELDS)), DEFAULT_RANKS
)
START_TIME = datetime(2024, 3, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "ARRAY<STRING>": pa.list_(pa.string()),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}

_HIGH_CONFIDENCE_LOF_FIELDS = {
    "allele": "T",
    "consequence": "stop_gained",
    "feature_type": "Transcript",
    "feature": "TX1",
    "canonical": "YES",
    "symbol_source": "HGNC",
    "lof": "HC",
    "allele_num": "1",
}


def make_annotation(
    symbol: str = "GENE1", field_names: Sequence[str] = STANDARD_FIELDS, **fields: str
) -> str:
    """Build a high-confidence loss-of-function annotation record, with overrides from `fields`."""
    values = {**_HIGH_CONFIDENCE_LOF_FIELDS, "symbol": symbol, **fields}
    return "|".join(values.get(name, "") for name in field_names)


def variant(variant_id: int, *records: str, **overrides) -> dict:
    """Build a variant row that defaults to a PASS variant on chromosome 1."""
    site = {
        "chrom": "1",
        "batch_no": 0,
        "pos": variant_id,
        "alleles": ["A", "T"],
        "filters": [],
    }
    annotation = {"info_vep": ",".join(records).split(","), "annotated_at": START_TIME}
    return {"variant_id": variant_id, **site, **annotation, **overrides}


def make_genotype_call(
    variant_id: int, s: str, gt: str | None = "0/1", **overrides
) -> dict:
    return {
        "variant_id": variant_id,
        "s": s,
        "gt": gt,
        "dp": 30,
        "gq": 90,
        "called_at": START_TIME,
        **overrides,
    }


def make_sample_columns(
    default_samples: Sequence[str], overrides: Mapping[str, Sequence[str]] | None = None
) -> list[dict]:
    samples_by_chrom = {
        **dict.fromkeys(CHROMOSOMES, default_samples),
        **(overrides or {}),
    }
    return [
        {"chrom": chrom, "col_pos": col_pos, "s": s}
        for chrom, ids in samples_by_chrom.items()
        for col_pos, s in enumerate(ids)
    ]


def description(field_names: Sequence[str] = STANDARD_FIELDS) -> str:
    return f"Effects (Format: one per feature, <a=b>). Format: {'|'.join(field_names).upper()}"


def write_study(data_dir: Path, tables: Tables) -> str:
    """Write all study tables. Omitted lookup tables get default rows; other omitted tables are empty."""
    default_tables = {
        "info_header": [
            {
                "field_id": "vep",
                "value_count": ".",
                "value_type": "String",
                "description": description(),
            }
        ],
        "consequence_ranks": [
            {"term": term, "severity_rank": rank}
            for term, rank in DEFAULT_RANKS.items()
        ],
    }
    for table_name in SCHEMAS:
        append_rows(data_dir, table_name, (default_tables | tables).get(table_name, []))
    return str(data_dir)


def append_rows(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Append rows to a study table as a new Parquet part file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        (column, _ARROW_TYPES[sql_type])
        for column, sql_type in map(str.split, SCHEMAS[table_name].split(", "))
    )
    pq.write_table(
        pa.Table.from_pylist(rows, schema),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def make_vcf_header(
    samples: Iterable[str], field_names: Sequence[str] = STANDARD_FIELDS
) -> list[str]:
    return [
        "##fileformat=VCFv4.2",
        f'##INFO=<ID=vep,Number=.,Type=String,Description="{description(field_names)}">',
        "#" + "\t".join([*FIXED_COLUMNS, *samples]),
    ]


def make_vcf_line(
    pos: int | str, annotation: str, genotypes: Iterable[str], **overrides: str
) -> str:
    site = [
        "chr",
        str(pos),
        ".",
        "A",
        "T",
        "50",
        "PASS",
        f"QD=9;vep={annotation};MQ=60",
        "GT:DP",
    ]
    return "\t".join(
        [
            *(dict(zip(FIXED_COLUMNS, site)) | overrides).values(),
            *(f"{gt}:30" for gt in genotypes),
        ]
    )


def compress_bgzf(data: bytes, block_bytes: int, level: int = 6) -> bytes:
    """Compress `data` as BGZF, including the empty EOF block."""
    blocks = []
    for chunk in [
        *(
            data[start : start + block_bytes]
            for start in range(0, len(data), block_bytes)
        ),
        b"",
    ]:
        body = zlib.compress(chunk, level, -15)
        header = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff\x06\0BC\x02\0" + struct.pack(
            "<H", len(body) + 25
        )
        blocks.append(header + body + struct.pack("<II", zlib.crc32(chunk), len(chunk)))
    return b"".join(blocks)


def write_delivery(
    delivery_dir: Path,
    files: Mapping[str, Sequence[str]],
    *,
    blocked: bool = True,
    end: str = "\n",
) -> str:
    delivery_dir.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        data = "".join(line + end for line in lines).encode()
        (delivery_dir / name).write_bytes(
            compress_bgzf(data, 300) if blocked else gzip.compress(data)
        )
    return str(delivery_dir)


def to_line_rows(files: Mapping[str, Sequence[str]]) -> list[dict]:
    return [
        {"file_name": name, "line_no": line_no, "line_text": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


# Maps each field to (typical values, edge-case values).
_FIELD_VALUES = {
    "consequence": (
        ["stop_gained", "frameshift_variant", "intron_variant&splice_donor_variant"],
        [
            "",
            "&",
            "novel&newer",
            "transcript_ablation&stop_gained",
            "Stop_gained",
            "novel&missense_variant",
        ],
    ),
    "feature_type": (
        ["Transcript"],
        ["RegulatoryFeature", "MotifFeature", "Intergenic", "", "transcript"],
    ),
    "feature": (["TX1", "TX2", "TX3"], ["", "Transcript"]),
    "canonical": (["YES"], ["", "yes", "YES "]),
    "symbol_source": (["HGNC"], ["EntrezGene", "", "hgnc"]),
    "lof": (["HC"], ["LC", "", "HC "]),
    "lof_flags": (
        [""],
        ["SINGLE_EXON", "NAGNAG_SITE,PHYLOCSF_WEAK", "SINGLE_EXON,SINGLE_EXON", " "],
    ),
    "lof_filter": (
        [""],
        [
            "END_TRUNC,INCOMPLETE_CDS,SMALL_INTRON,ANC_ALLELE",
            "OTHER,END_TRUNC",
            ",5UTR_SPLICE",
        ],
    ),
    "lof_info": (
        ["", "PERCENTILE:0.5,GERP_DIST:1,50_BP_RULE:PASS"],
        ["A:1,NEW_KEY:2", "A:1,MAX_ORF", "A:1, BP_DIST"],
    ),
    "hgvsc": (
        ["TX1:c.1A>T", "TX2:c.1A>T", "TX1:c.2A>T"],
        ["", "nocolon", "TX1:", "TX1:c:3"],
    ),
    "allele_num": (["1", "2"], ["", "0", "-1", "+2", "01", "NA"]),
    "distance": (["", "12"], ["1.5", " 1", "2147483648", "-2147483648", "1e3", "٣"]),
    "sift": (
        ["", "tolerated(0.12)"],
        ["benign", "(0.5)", "a(b(1))", "x(-1e-3)", "x(NaN)", "x(1d)", "x(.5", ")"],
    ),
    "polyphen": (["", "benign(0)"], ["unknown(-)", " x (1.)", "x()", "x(1))"]),
}
_GENOTYPES = (
    ["0/1", "0/1", "1|0", "1/1", "./."],
    [
        "0/0",
        "0",
        "1",
        "2/2",
        "1/2",
        "0|2",
        "./1",
        ".",
        "",
        "00/0",
        "01/1",
        "1/1/1",
        " 0/1",
        "٠/١",
        "99999999999/1",
    ],
)
_SYMBOLS = {
    "1": ["GENE1", "GENE2", "", "NA"],
    "2": ["LONG1", "LONG1", "gene_symbol", ' "Q"#+%41 '],
    "11": ["ﬀ", "😀", "GENE1"],
    "12": ["GENE3", "back\\slash"],
    "21": ["GENE4"],
    "X": ["BOTH1", "GENE5"],
    "Y": ["BOTH1"],
    "M": ["MITO1"],
}
_SAMPLES = [
    *(f"S{number:02d}" for number in range(24)),
    "s01",
    " S01",
    "Zoë%20",
    "#9",
    "😀",
    "ﬀ",
]


def generate_edge_case_tables(seed: int = 1) -> Tables:
    """Generate study tables with many null, duplicate, malformed and other edge-case values."""
    generator = _EdgeCaseGenerator(seed)
    variants = [generator.variant(variant_id) for variant_id in range(-5, 400)]
    return {
        "variant_records": variants,
        "genotype_calls": generator.calls([row["variant_id"] for row in variants]),
        "sample_columns": make_sample_columns(
            [*_SAMPLES, "S03"], generator.odd_lists(["1", "X", "Y", "M"])
        ),
        "sample_traits": [generator.traits(s) for s in [*_SAMPLES[2:], "NEVER"]],
        "vcf_lines": to_line_rows(generator.delivery()),
    }


class _EdgeCaseGenerator(random.Random):
    def mostly(self, typical_values: Sequence, edge_cases: Sequence):
        return self.choice(edge_cases if self.random() < 0.15 else typical_values)

    def moment(self) -> datetime:
        return START_TIME + timedelta(
            minutes=self.mostly(range(0, 20_000, 30), [-40_000_000, 7 * 24 * 60])
        )

    def annotation(self, chrom: str, field_names: Sequence[str]) -> str:
        def generate_record() -> str:
            fields = {
                name: self.mostly(*values) for name, values in _FIELD_VALUES.items()
            }
            return make_annotation(
                self.choice(_SYMBOLS.get(chrom, ["GENE1"])), field_names, **fields
            )

        text = ",".join(generate_record() for _ in range(self.randint(1, 3)))
        return self.mostly(
            [text], [text[:-9], text + "|", text + ",", "BP_DIST" + text, ""]
        )

    def variant(self, number: int) -> dict:
        chrom = self.mostly(["1", "2", "2", *_SYMBOLS], ["M", "", "chr1"])
        text = self.annotation(chrom, STANDARD_FIELDS)
        metric_columns = ("qual", "info_qd", "info_mq")
        return variant(
            number,
            chrom=chrom,
            batch_no=self.randint(0, 2),
            pos=self.randint(1, 25),
            alleles=self.mostly(
                [["A", "T"], ["A", "T", "G"]], [[], ["A", None, "T"], ["A,T"]]
            ),
            filters=self.mostly([[]], [None, ["AC0"], [None], [""]]),
            info_vep=self.mostly(
                [text.split(",")], [None, [], [None], [text], [None, *text.split(",")]]
            ),
            annotated_at=self.moment(),
            **{
                name: self.mostly(
                    [self.uniform(0, 70)], [None, math.nan, math.inf, -1e300]
                )
                for name in metric_columns
            },
        )

    def calls(self, variant_ids: Sequence[int]) -> list[dict]:
        rows = []
        for variant_id in [*variant_ids, 10**12]:
            related_samples = self.choice(
                [["S10", "S11"], ["S11", "S12"], ["😀", "ﬀ"], [], []]
            )
            other_samples = self.sample(
                [*_SAMPLES, "UNLISTED", "W1"], self.mostly([0, 1, 2], [len(_SAMPLES)])
            )
            for s in dict.fromkeys([*related_samples, *other_samples]):
                quality_metrics = {
                    name: self.mostly(range(8, 60), [None, 0, -1])
                    for name in ("dp", "gq")
                }
                gt = self.mostly(_GENOTYPES[0], [None, "1/1\n", *_GENOTYPES[1]])
                rows += [
                    make_genotype_call(
                        variant_id, s, gt, called_at=self.moment(), **quality_metrics
                    )
                ] * self.mostly([1], [2, 5])
        failed_sample_calls = [
            make_genotype_call(variant_id, "S20", "./.") for variant_id in variant_ids
        ]
        return [row for row in rows if row["s"] != "S20"] + failed_sample_calls

    def odd_lists(self, keys: Sequence[str]) -> dict[str, list[str]]:
        withdrawn = ["W1" if s in ("S05", "S06") else s for s in _SAMPLES]
        swapped = [_SAMPLES[1], _SAMPLES[0], *_SAMPLES[2:], "S03"]
        return dict(
            zip(
                keys,
                [withdrawn, swapped, [*_SAMPLES[:8], "", *_SAMPLES[9:]], _SAMPLES[:-3]],
            )
        )

    def traits(self, s: str) -> dict:
        return {
            "s": s,
            "sex": self.mostly("FM", ["U", "m", None]),
            "age_years": self.mostly(range(40, 70), [None, 0, 999]),
            "centre": self.choice(
                ["North", " north ", "NÖRTH", "north\t", " ", "Unknown", None]
            ),
            "is_case": self.mostly([True, False], [None]),
        }

    def data_line(self, chrom: str, field_names: Sequence[str], n_samples: int) -> str:
        annotation = self.annotation(chrom, field_names)
        line = make_vcf_line(
            self.mostly(range(1, 9), ["007", "", "-1", "1234567890", "1.0"]),
            annotation,
            (
                self.mostly(["0/0"] * 30 + _GENOTYPES[0], _GENOTYPES[1])
                for _ in range(n_samples)
            ),
            ALT=self.mostly(["T"], ["T,G", "", "T,"]),
            QUAL=self.mostly(["50.5"], [".", "1e3", "inf", ""]),
            FILTER=self.mostly(["PASS"], [".", "", "AC0;LowQual", "pass"]),
            INFO=self.mostly(
                [f"vep={annotation}"],
                [".", "vep=.", f"old_vep=x;vep={annotation};vep=y", "vep"],
            ),
        )
        return self.mostly([line], ["", " ", line + "\t", line[:20], "#comment"])

    def delivery(self) -> dict[str, list[str]]:
        """Generate VCF files whose annotation field order differs from that of the imported call set."""
        field_names = STANDARD_FIELDS[::-1]
        meta_lines = [
            '##FILTER=<ID=AC0,Description="a, b=c>",ID=again>',
            "##FORMAT=<>",
            '##INFO=<ID="vep",Description="Format: Second|Declaration">',
            "##INFO=<ID=cut",
            "##info=<ID=lower>",
        ]
        sample_overrides = self.odd_lists(["c1_b10", "c2_b1", "cX_b0", "c1_b1"])
        files = {}
        for chrom in _SYMBOLS:
            for batch in ("0", "1", "10", "21") if chrom in ("1", "2") else ("0",):
                samples = sample_overrides.get(f"c{chrom}_b{batch}", _SAMPLES)
                lines = [
                    self.data_line(chrom, field_names, len(samples)) for _ in range(16)
                ]
                header = [
                    *make_vcf_header(samples, field_names),
                    *meta_lines,
                    "#CHROM\tagain",
                ]
                files[f"exome_c{chrom}_b{batch}_v1.vcf.gz"] = [
                    *header,
                    *lines,
                    lines[0],
                ]
        valid_line = make_vcf_line(
            5, make_annotation("GENE6", field_names), ["0/1"] * len(_SAMPLES)
        )
        return files | {
            "exome_c1_b0_v1.vcf.gz.tmp": files["exome_c1_b0_v1.vcf.gz"],
            "exome_c3_b0_v1.vcf.gz": [valid_line],
            "exome_c4_b0_v1.vcf.gz": make_vcf_header(_SAMPLES, [*field_names, "extra"]),
            "late [header]+%41,c5_b007_c6_b1.vcf.gz": [
                valid_line,
                make_vcf_header(_SAMPLES)[-1],
            ],
            "_hidden_c7_b0.vcf.gz": [
                *make_vcf_header(_SAMPLES, field_names),
                valid_line,
            ],
            "second_c21_b0.vcf.gz": make_vcf_header(_SAMPLES, ["other"]),
        }
