"""A small set of the standard tables, populated with edge-case rows.

All data here, including the malformed text lines, is synthetic.
"""

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from probeloom.schema import TABLE_SCHEMAS
from tests.support import INF, NAN

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# The last two sort differently in UTF-8 bytes than in UTF-16.
SAMPLES = [
    "a",
    "A",
    "a ",
    "",
    "NA",
    '#b,"c"',
    "tab\there",
    "_x:*[y]",
    "007",
    "￮",
    "\U0001f9ec",
]
TRANSCRIPT_CLUSTERS = ["T1", "t1", "NA", "", "T,2", "\U0001f9ec"]
START_TIME = datetime(2024, 3, 4, 23, 30, tzinfo=timezone.utc)


def _make_chip_tables() -> dict[str, list[tuple]]:
    pmfeature = [
        (probe, probe % 14, probe % 25 - 4, probe // 5) for probe in range(1, 71)
    ]
    pmfeature += [(3, 4, 3, 0), (5, 6, None, 1), (80, 1, None, None)]
    pmfeature += [(81, 99, 0, 0), (2**40, 2, 1, 1)]
    names = [
        "P0",
        "P1",
        "P1",
        "p1",
        None,
        "NA",
        "",
        "P\t7",
        "P8",
        "␉␛t",
        "P10",
        None,
        "Q",
        "R",
    ]
    types = ["main"] * 8 + [
        "background",
        "background",
        "Main",
        "background",
        None,
        "spike",
    ]
    core_mps = [(fsetid, TRANSCRIPT_CLUSTERS[fsetid % 5]) for fsetid in range(12)]
    core_mps += [
        (4, ""),
        (2, "t1"),
        (12, None),
        (99, "orphan"),
        (99, None),
        (98, "unused"),
    ]
    return {
        "pmfeature": pmfeature + pmfeature[:9],
        "featureset": [*zip(range(14), names, types), (50, "P50", "main")],
        "core_mps": core_mps + core_mps[:3],
    }


def _make_sample_sheet(rng: random.Random) -> list[tuple]:
    return [
        (
            sample,
            rng.choice(["s1", "s1", "S1", "", "a/b=c", None]),
            rng.choice(["b1", "b2", "b3", "", None]),
            rng.choice(["skin", "blood", "", None]),
            rng.choice(["case", "control"] * 3 + ["Case", None]),
            [True, False, True, None, True][index % 5],
            None,
        )
        for index, sample in enumerate(SAMPLES[:-1] + [f"s{n}" for n in range(20)])
    ]


def _make_raw_intensities(rng: random.Random) -> list[tuple]:
    def generate_intensity() -> float | None:
        edge_values = [None, NAN, INF, -INF, 0.0, -3.0, 65535.0, 2.0**29]
        typical_value = rng.gauss(90, 12) + rng.expovariate(0.02)
        return (
            rng.choice(edge_values)
            if rng.random() < 0.08
            else round(typical_value, rng.choice([0, 2]))
        )

    paths = [f"/scans/{sample}" for sample in SAMPLES[:8]] + [
        "/again/a",
        "/z/a.CEL.gz",
        "bare",
    ]
    paths.append("/deep" * 60 + "/" + "n" * 300)
    timestamps = [
        START_TIME + timedelta(hours=n // 2) if n % 4 != 3 else None
        for n in range(len(paths))
    ]
    rows = [
        (path, probe, generate_intensity(), timestamp)
        for path, timestamp in zip(paths, timestamps)
        for probe in [*range(1, 85), 2**40]
        if rng.random() < 0.95
    ]
    rows += [
        ("/flat", probe, 20.0, START_TIME.replace(year=1969)) for probe in range(1, 60)
    ]
    rows += [("/blank", probe, None, None) for probe in range(1, 5)]
    rows += [
        ("/one", 7, 55.0, START_TIME),
        ("/0/A", 500, 1.0, START_TIME),
        ("/z/blank", 1, 2.0, None),
    ]
    return rows + rows[:40] + [rows[3]] * 30


def _make_flat_file_lines() -> list[tuple]:
    header = "sample\tprobe\ttranscript_cluster\tintensity_value"
    values = ["1", "+2.", ".5e-3", "1e999", "NA", "NaN", ""]
    values += ["nan", "1,5", " 1", "1d", "0x1p3", "-0", "."]
    tsv_lines = [
        f"s\t{index}\tT{index % 3}\t{value}" for index, value in enumerate(values)
    ]
    tsv_lines += [
        "",
        "\r",
        " ",
        "\t\t\t",
        "NA\t007\t\t3\r",
        "s\t1\tT\t3\r\r",
        '"s"\t1\t"T\t4',
        header,
    ]
    tsv_lines += [
        "s\t-1\tT\t1",
        "s\t١\tT\t1",
        f"s\t{'9' * 18}\tT\t1",
        f"s\t{'9' * 19}\tT\t1",
    ]
    tsv_lines += [
        "s\t1\tT",
        "s\t1\tT\t1\t",
        "a\rb\t2\tT\t5",
        "検体 \t3\tT\t6 ",
        "7" * 20_000,
    ]
    csv_lines = ['"a,b","1","T""x""",2', '"",1,"NA","NaN"', 'a"b,1,T,2', '"a"b,1,T,2']
    csv_lines += ['"a,1,T,2', ",,,"]
    csv_lines += [
        "a,1,T,2\r",
        "a,1,T",
        'a,1,T,"2",',
        '"a", 1,T,2',
        '"' + '""' * 9000 + '",1,T,2',
        "",
    ]
    files = {
        "plain.tsv": [header, *tsv_lines],
        "upper, two.tsv": [
            header.upper() + "\r",
            *(f"u\t{n}\tT1\t{n % 4}" for n in range(40)),
        ],
        "_Größe:[1]%41+.tsv": [header, "g\t1\tT1\t8"],
        "packed.gz": ["probe\tsample\ta.b `c`\tvalue (x)", "z\t1\tT1\t8"],
        "no header": ["h\t1\tT\t1", "h\t1\tT\t1", "h\t2\tT\t2"],
        "blank first line": ["", "h\t3\tT\t3"],
        "b.parquet": [header, "b\t1\tT1\t4"],
        "only header.tsv": [header],
        "": ["x\tX\ttranscript_cluster", "e\t1\tT\t1"],
        "quoted.csv": ['"Sample","probe","probeset","intensity_value"', *csv_lines],
        "tabs in ü.csv": [header, "s\t1\tT\t1"],
    }
    rows = [
        (name, n + 1, line)
        for name, lines in files.items()
        for n, line in enumerate(lines)
    ]
    return rows + [("cut.tsv", 5, "c\t1\tT\t1"), ("cut.tsv", 9, "c\t2\tT\t2")]


def _make_probe_rows(rng: random.Random, edge_values: list) -> list[tuple]:
    rows = [
        (
            sample,
            probe,
            TRANSCRIPT_CLUSTERS[probe % 5],
            float(rng.randint(1, 40) * (1 + probe % 3)),
        )
        for sample in SAMPLES
        for probe in [*range(24), 3, 3, 8]
        if rng.random() < 0.93
    ]
    rows = [
        (*row[:3], rng.choice(edge_values)) if rng.random() < 0.06 else row
        for row in rows
    ]
    rows += [("s0", *row[1:]) for row in rows if row[0] == "a"] * 2
    rows += [
        ("s1", 1, "T1", 5.0),
        ("s2", 1, "gaps", None),
        ("s3", 9, TRANSCRIPT_CLUSTERS[-1], 2.5),
    ]
    return rows + [("s4", 0, "T1", 7.0)] * 60


def _make_expression_archive(rng: random.Random) -> list[tuple]:
    edge_values = [
        None,
        "",
        " NA ",
        "NaN",
        "-Infinity",
        "1e999",
        "inf",
        "1d",
        " 7.5 ",
        "\t7",
        "1,5",
    ]
    samples = SAMPLES + [f"s{n}" for n in range(14)]
    rows = []
    for sample in samples:
        factors = [rng.gauss(0, 1) for _ in range(3)]
        for release in rng.sample(range(5), rng.choice([1, 1, 3])):
            for index, cluster in enumerate(
                TRANSCRIPT_CLUSTERS + [f"c{n}" for n in range(9)]
            ):
                value = 8 + (-1) ** index * factors[index % 3] + rng.gauss(0, 0.6)
                text = rng.choice(edge_values) if rng.random() < 0.1 else f"{value:.4f}"
                if rng.random() < 0.9:
                    rows.append(
                        (cluster, sample, text, START_TIME + timedelta(days=release))
                    )
    rows += [
        (cluster, sample, "0.1", START_TIME)
        for sample in samples
        for cluster in ("k1", "k2")
    ]
    rows += [
        (row[0], f"copy{n}", *row[2:])
        for row in rows
        if row[1] == "a"
        for n in range(5)
    ]
    return (
        rows
        + rows[:25]
        + [("rare", "A", "3", START_TIME), ("T1", "unusable", "NA", START_TIME)]
    )


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every standard table as Parquet. Tables missing from `tables` are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        write_rows(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    fields = [field.split() for field in TABLE_SCHEMAS[table_name].split(",")]
    schema = pa.schema({name: _ARROW_TYPES[data_type] for name, data_type in fields})
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    invalid_values = [None, NAN, INF, -INF, 0.0, -0.0, -2.0]
    tables = _make_chip_tables() | {
        "sample_sheet": _make_sample_sheet(rng),
        "raw_intensities": _make_raw_intensities(rng),
        "flat_lines": _make_flat_file_lines(),
        "corrected_transcripts": _make_probe_rows(rng, invalid_values),
        "corrected_probesets": _make_probe_rows(rng, [*invalid_values, 1e200]),
        "normalized_probes": [
            (sample, probe, f"P{probe % 7}", cluster, value)
            for sample, probe, cluster, value in _make_probe_rows(rng, invalid_values)
        ],
        "expression_archive": _make_expression_archive(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
