"""Landed raw files: parsing checked against pandas, odd archives, layout, staging once."""

import io
import os
import zipfile

import pandas as pd
import pyarrow.parquet as pq
import pytest

from boletim.plans import ingest
from boletim.sources import landed as raw


def pandas_rows(path, content, columns):
    """Independent parse of one landed file with pandas."""
    out = []
    members = []
    if path.lower().endswith(".csv"):
        members = [(None, content)]
    elif path.lower().endswith(".zip"):
        try:
            z = zipfile.ZipFile(io.BytesIO(content))
            members = [(n, z.read(n)) for n in z.namelist() if n.lower().endswith(".csv")]
        except zipfile.BadZipFile:
            members = []
    for member, data in members:
        try:
            text = data.decode("utf-8")
        except UnicodeDecodeError:
            text = data.decode("iso-8859-1")
        sep = ";" if ";" in text.split("\n", 1)[0] else ","
        frame = pd.read_csv(io.StringIO(text), sep=sep, dtype=str, keep_default_na=False, skip_blank_lines=True)
        for i, rec in enumerate(frame.to_dict("records"), start=1):
            out.append((path, member, i, *[(rec.get(c) or None) for c in columns]))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_zip_scan_matches_pandas(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    table = pq.read_table(os.path.join(folder, "landed_files.parquet")).to_pylist()
    cols = ("NU_INSCRICAO", "CO_MUNICIPIO_PROVA", "CO_ESCOLA", "NU_NOTA_MT", "NU_NOTA_REDACAO")
    expected = [r for f in table if f["path"].lower().endswith(".zip") for r in pandas_rows(f["path"], f["content"], cols)]
    got = [tuple(r) for r in ingest.zip_csv_scan(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def odd_files():
    # Made-up deliveries: a good archive with a non-CSV member, quoted separators and
    # line breaks, a short line and Latin-1 text; a plain CSV; a corrupt archive.
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("DADOS/a.csv", 'NU_INSCRICAO;CO_ESCOLA;NU_NOTA_MT\n1;"X;1";500\n\n2;"multi\nline";\n3;Sé\n'.encode("iso-8859-1"))
        z.writestr("LEIA-ME.txt", "not data")
        z.writestr("DADOS/B.CSV", "CO_ESCOLA,NU_INSCRICAO\nS,9\n")
    plain = 'NU_INSCRICAO,NU_NOTA_MT,NO_MUNICIPIO_PROVA\n7,"6,5",São\n'.encode("utf-8")
    return [
        ("landing/exam/2019/x/good.zip", buf.getvalue()),
        ("landing/exam/2021/x/plain.csv", plain),
        ("landing/exam/2020/x/broken.zip", b"PK\x03\x04 truncated"),
    ]


def test_odd_files_parse_as_specified(spark):
    df = spark.createDataFrame(odd_files(), "path string, content binary")
    got = sorted(tuple(r) for r in raw.parse_landed(df, ("NU_INSCRICAO", "CO_ESCOLA", "NU_NOTA_MT")).collect())
    assert got == sorted(
        [
            ("landing/exam/2019/x/good.zip", "DADOS/a.csv", 1, "1", "X;1", "500"),
            ("landing/exam/2019/x/good.zip", "DADOS/a.csv", 2, "2", "multi\nline", None),
            ("landing/exam/2019/x/good.zip", "DADOS/a.csv", 3, "3", "Sé", None),
            ("landing/exam/2019/x/good.zip", "DADOS/B.CSV", 1, "9", "S", None),
            ("landing/exam/2021/x/plain.csv", None, 1, "7", None, "6,5"),
        ]
    )
    assert [r.path for r in raw.unreadable_files(df).collect()] == ["landing/exam/2020/x/broken.zip"]


def test_layout_check_reports_differences(spark):
    df = spark.createDataFrame(odd_files(), "path string, content binary")
    rows = {(r.path, r.member): r for r in raw.layout_check(df, ("NU_INSCRICAO", "CO_ESCOLA", "NU_NOTA_MT")).collect()}
    a = rows[("landing/exam/2019/x/good.zip", "DADOS/a.csv")]
    assert (a.separator, a.encoding, a.missing, a.extra, a.same_order) == (";", "ISO-8859-1", [], [], True)
    b = rows[("landing/exam/2019/x/good.zip", "DADOS/B.CSV")]
    assert (b.missing, b.extra, b.same_order) == (["NU_NOTA_MT"], [], False)
    p = rows[("landing/exam/2021/x/plain.csv", None)]
    assert (p.encoding, p.missing, p.extra, p.data_lines) == ("UTF-8", ["CO_ESCOLA"], ["NO_MUNICIPIO_PROVA"], 1)
    assert ("landing/exam/2020/x/broken.zip", None) not in rows


def test_staging_accepts_verified_files_once(spark):
    from boletim.sources.storage import run_folder

    files = odd_files()
    df = spark.createDataFrame(files, "path string, content binary")
    import hashlib

    manifest = spark.createDataFrame(
        [
            ("landing/exam/2019/x/good.zip", hashlib.sha256(files[0][1]).hexdigest().upper(), 1),
            ("plain.csv", "0" * 64, 1),
            ("landing/exam/2022/x/never.csv", "1" * 64, 1),
        ],
        "file_name string, sha256 string, size_bytes long",
    )
    status = {r.path: r.status for r in raw.verify_checksums(df, manifest).collect()}
    assert status == {
        "landing/exam/2019/x/good.zip": "ok",
        "landing/exam/2021/x/plain.csv": "mismatch",
        "landing/exam/2020/x/broken.zip": "unlisted",
        "landing/exam/2022/x/never.csv": "missing",
    }
    folder = run_folder(spark, "test_staging")
    first = ingest.stage_verified(df, manifest, f"{folder}/staged", f"{folder}/quarantine", f"{folder}/r1").count()
    again = ingest.stage_verified(df, manifest, f"{folder}/staged", f"{folder}/quarantine", f"{folder}/r2")
    assert first == 4 and again.count() == 4
    assert {r.ano for r in again.collect()} == {2019}


def test_a_damaged_member_does_not_hide_the_others(spark):
    # Made-up archive whose second member is overwritten.
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name in "abc":
            z.writestr(f"{name}.csv", f"NU_INSCRICAO\n{name * 50}\n")
    content = buf.getvalue().replace(b"b" * 50, b"x" * 50)
    df = spark.createDataFrame([("landing/exam/2020/d.zip", content)], "path string, content binary")
    assert [r.member for r in raw.parse_landed(df, ("NU_INSCRICAO",)).collect()] == ["a.csv", "c.csv"]
    assert [tuple(r) for r in raw.unreadable_files(df).collect()] == [("landing/exam/2020/d.zip", "b.csv")]


def test_long_fields_and_odd_line_breaks(spark):
    # Made-up files: a field beyond the CSV module's default limit, and byte 0x85 inside a Latin-1 field.
    files = [("a/long.csv", b"NU_INSCRICAO\n" + b"9" * 200_000), ("a/latin.csv", b"NU_INSCRICAO\n1\xe9\x852\n3\n")]
    df = spark.createDataFrame(files, "path string, content binary")
    assert max(len(r.NU_INSCRICAO) for r in raw.parse_landed(df, ("NU_INSCRICAO",)).collect()) == 200_000
    assert {r.path: r.data_lines for r in raw.layout_check(df).collect()} == {"a/long.csv": 1, "a/latin.csv": 2}


def test_a_large_member_is_read_in_bounded_memory():
    """An archive of some hundred kilobytes that unpacks to 200 MB."""
    import tracemalloc

    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z, z.open("big.csv", "w") as out:
        out.write(b"NU_INSCRICAO;NO\n")
        for _ in range(200):
            out.write((b"123456789012;" + b"x" * 1035 + b"\n") * 1000)
    tracemalloc.start()
    (found,) = raw.readable_csvs("a.zip", buf.getvalue())
    with found.lines() as lines:
        sep, header = raw.read_header(lines)
        rows = sum(1 for _ in raw.data_rows(lines, sep))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (header, rows) == (["NU_INSCRICAO", "NO"], 200_000) and peak < 20e6


def census_rows(files):
    """Independent parse of the census deliveries, with plain Python."""
    import csv
    import hashlib
    import re

    def text(row, name):
        return row.get(name) or None

    out = []
    for f in files:
        if (f["listed_sha256"] or "").lower() != hashlib.sha256(f["content"]).hexdigest():
            continue
        year = int(re.search(r"censo/(\d+)", f["path"])[1])
        contents = [f["content"]]
        if f["path"].endswith(".zip"):
            archive = zipfile.ZipFile(io.BytesIO(f["content"]))
            contents = [archive.read(n) for n in archive.namelist() if n.lower().endswith(".csv")]
        for data in contents:
            try:
                decoded = data.decode("utf-8")
            except UnicodeDecodeError:
                decoded = data.decode("iso-8859-1")
            sep = ";" if ";" in decoded.split("\n", 1)[0] else ","
            reader = csv.DictReader(io.StringIO(decoded, newline=""), delimiter=sep, restval="")
            names = reader.fieldnames or []
            school = next((n for n in ("CO_ESCOLA", "CO_ENTIDADE") if n in names), None)
            place = next((n for n in ("CO_MUNICIPIO", "CO_MUNICIPIO_ESCOLA", "COD_MUNICIPIO") if n in names), None)
            if school is None or place is None:
                continue
            for row in reader:
                flags = [int(row[n] in ("1", "SIM", "S", "True", "true")) if n in names else None for n in ("LABORATORIO_CIENCIAS", "BIBLIOTECA", "INTERNET")]
                texts = [text(row, n) for n in ("NO_ENTIDADE", "NO_MUNICIPIO", "SG_UF", "NU_CEP", "TP_DEPENDENCIA", "QT_MATRICULAS")]
                out.append((f["path"], year, text(row, school), text(row, place), *texts, *flags))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_census_deliveries_are_staged_once(spark, data_root, scale):
    from boletim.sources.storage import run_folder

    folder = os.path.join(data_root, scale)
    files = pq.read_table(os.path.join(folder, "landed_census_files.parquet")).to_pylist()
    landed = spark.read.parquet(os.path.join(folder, "landed_census_files.parquet"))
    out = run_folder(spark, "test_census")
    for _ in range(2):
        staged = ingest.stage_census(landed, f"{out}/staged", f"{out}/quarantine")
        assert sorted(map(tuple, staged.collect()), key=repr) == sorted(census_rows(files), key=repr)
    listed = [r.path for r in spark.read.parquet(f"{out}/quarantine").collect()]
    loaded = {r[0] for r in census_rows(files)}
    assert listed and len(listed) == len(set(listed)) and not loaded & set(listed)
