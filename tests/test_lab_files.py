"""Lab files of every dialect, odd lines included, against a plain CSV reader."""

import csv
import datetime
import os

import pytest

from variantlake.operators import lab_files as lf
from variantlake.plans import lab_files

HEADER = ["DNI_paciente", "Fecha, hora y lugar", "Variante", "frec_alelica", "tipo_muestra"]
# Made-up findings; the last one has a date of another form and no number.
ROWS = [["1", "2020-01-02, 10:20, Clínica, Norte", "KRX (c.1A>G)", "0.5", 'a "b"'],
        [" 2 ", "2020-02-30, 10:20, X", "d;e|f", "x", ""],
        ["3", "02/01/2020", "", "1e-2", "sangre"]]


def as_bytes(delimiter, encoding, newline, rows):
    def cell(x):
        return '"' + x.replace('"', '""') + '"' if any(c in x for c in ',;\t|"') else x
    return newline.join(delimiter.join(map(cell, r)) for r in rows).encode(encoding)


DIALECTS = [(",", "utf-8", "\n"), (";", "latin-1", "\r\n"), ("\t", "utf-8", "\r\n"), ("|", "latin-1", "\n")]


def table(spark, contents):
    return spark.createDataFrame([(n, bytearray(c)) for n, c in contents.items()],
                                 "file_name string, content binary")


def test_report_of_odd_files(spark):
    contents = {
        "empty": b"", "blank lines": b"\n\r\n\n", "header only": b"a;b;c",
        "no delimiter": b"word\nother\n", "short and long": b"a,b\n1,2\n1\n1,2,3\n\n4,5\n",
        "header differs": b"a,b,c\n1,2\n3,4\n", "tie": b"a;b,c\n", "open quote": b'a,b\n"x,y\n1,2\n',
        "late byte": b"a|b\n" + b"1|2\n" * 5000 + b"\xf1|3\n", "larger count": b"a,b;c;d\n"}
    got = {r[0]: tuple(r)[1:] for r in lf.intake_report(lf.file_lines(table(spark, contents))).collect()}
    assert got == {
        "empty": ("UTF-8", ",", 0, 0, 0), "blank lines": ("UTF-8", ",", 0, 0, 0),
        "header only": ("UTF-8", ";", 3, 0, 0), "no delimiter": ("UTF-8", ",", 1, 1, 0),
        "short and long": ("UTF-8", ",", 2, 2, 2), "header differs": ("UTF-8", ",", 3, 0, 2),
        "tie": ("UTF-8", ",", 2, 0, 0), "open quote": ("UTF-8", ",", 2, 1, 1),
        "late byte": ("ISO-8859-1", "|", 2, 5001, 0), "larger count": ("UTF-8", ";", 3, 0, 0)}


def test_same_lines_in_any_dialect_give_the_same_findings(spark):
    rows = [HEADER, *ROWS]
    moved = [[*r[::-1], "extra"] for r in rows]  # other column order, one more column
    moved[0] = [c.upper() for c in moved[0]]
    contents = {f"f{i}": as_bytes(*d, rows) for i, d in enumerate(DIALECTS)}
    contents |= {f"m{i}": as_bytes(*d, moved) for i, d in enumerate(DIALECTS)}
    patients = spark.createDataFrame([(7, "2"), (6, " 2"), (9, None)], "patient_id long, national_id string")
    variants = spark.createDataFrame([(4, "KRX (c.1A>G) "), (5, "KRX (c.1A>G)"), (6, "krx")],
                                     "id long, description string")
    got = lf.findings(lf.judged_lines(table(spark, contents)), patients, variants).collect()
    want = [(2, "1", datetime.date(2020, 1, 2), "10:20", "Clínica, Norte", 'a "b"', None,
             "KRX (c.1A>G)", 0.5, None, None, 4),
            (3, "2", None, None, None, None, None, "d;e|f", None, None, 6, None),
            (4, "3", None, None, None, "sangre", None, None, 0.01, None, None, None)]
    for name in contents:
        assert sorted(tuple(r)[1:] for r in got if r.file_name == name) == want, name


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_given_files_against_a_plain_reader(spark, data_root, name, scratch):
    folder = os.path.join(data_root, name)
    report = {r.file_name: r for r in
              lab_files.lab_file_intake_report(spark, folder, f"{scratch}/bad").collect()}
    bad = {(r.file_name, r.line_no): r.n_fields for r in spark.read.parquet(f"{scratch}/bad").collect()}
    everything = {(r.file_name, r.line_no): r for r in lab_files.ingest_mixed_exports(spark, folder).collect()}
    files = spark.read.parquet(f"{folder}/lab_export_files.parquet").collect()
    assert len(report) == len(files)
    n_rows = n_bad = 0
    for f in files:
        r = report[f.file_name]
        lines = bytes(f.content).decode(r.encoding).split("\n")
        header = None
        for i, line in enumerate(lines, 1):
            line = line.removesuffix("\r")
            if not line:
                continue
            cells = next(csv.reader([line], delimiter=r.delimiter))
            if header is None:
                header = cells
                assert r.n_columns == len(header)
            elif len(cells) == len(header):
                n_rows += 1
                row = everything[f.file_name, i].asDict()
                assert [row[h] for h in header] == [c.strip() or None for c in cells]
            else:
                n_bad += 1
                assert bad[f.file_name, i] == len(cells)
    assert (n_rows, n_bad) == (len(everything), len(bad))
    assert (n_rows, n_bad) == tuple(sum(r[k] for r in report.values()) for k in ("n_rows", "n_bad"))
    assert n_bad > 0
