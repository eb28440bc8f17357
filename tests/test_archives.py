"""Zip archives and extracted .dat files read into the archive line table."""

import datetime as dt
import io
import os
import re
import zipfile

import duckdb
import pytest

from starboard.operators import drops
from starboard.plans import drops as plans
from starboard.sources.archives import (read_catalogue_text, read_rating_text,
                                        read_zip_lines, stream_zip_lines)
from starboard.sources.tables import DROP_ARCHIVES_SCHEMA

ARRIVAL = dt.datetime(2009, 3, 1, 12, 30, 15, tzinfo=dt.timezone.utc)


def _zip(path, members, mtime=ARRIVAL):
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    os.utime(path, (mtime.timestamp(), mtime.timestamp()))


def _lines(df):
    return sorted((r.archive, r.member, r.line_no, r.line) for r in df.collect())


def test_zip_members_lines_and_odd_bytes(spark, tmp_path):
    # Made-up deliveries: a nested member, CRLF endings, an empty line, a byte
    # that is not UTF-8, no final newline, and a member that is not wanted.
    _zip(tmp_path / "drop-a.zip", {
        "ml/ratings.dat": b"1::10::4.5::978300760\r\n\n2::10::x::978300761\n3\t11\t3\t978300762",
        "ml/movies.dat": b"10::Caf\xe9 Night (1999)::Drama|Comedy\n11::Two::Parts::Extra\n",
        "ml/tags.dat": b"1::10::ignored\n",
    })
    _zip(tmp_path / "drop-b.zip", {"ratings.dat": b""})
    (tmp_path / "notes.txt").write_text("not an archive")
    lines = read_zip_lines(spark, str(tmp_path))
    assert _lines(lines) == [
        ("drop-a.zip", "movies.dat", 1, "10::Caf� Night (1999)::Drama|Comedy"),
        ("drop-a.zip", "movies.dat", 2, "11::Two::Parts::Extra"),
        ("drop-a.zip", "ratings.dat", 1, "1::10::4.5::978300760\r"),
        ("drop-a.zip", "ratings.dat", 2, ""),
        ("drop-a.zip", "ratings.dat", 3, "2::10::x::978300761"),
        ("drop-a.zip", "ratings.dat", 4, "3\t11\t3\t978300762"),
    ]
    assert {r.received_at.replace(tzinfo=None) for r in lines.collect()} == {
        ARRIVAL.replace(tzinfo=None)}
    parsed, rejected = drops.drop_ratings(lines)
    assert sorted((r.user_id, r.movie_id, r.rating, r.ts_epoch) for r in parsed.collect()) == [
        (1, 10, 4.5, 978300760), (3, 11, 3.0, 978300762)]
    assert [(r.line_no, r.reason) for r in rejected.collect()] == [(3, "bad_rating")]
    movies, _ = drops.drop_catalogue(lines)
    assert sorted((r.movie_id, r.genres) for r in movies.collect()) == [
        (10, "Drama|Comedy"), (11, "Parts::Extra")]


def test_zip_line_numbers_cross_batches(spark, tmp_path):
    body = "".join(f"{i}::{i}::3::{1000 + i}\n" for i in range(1, 200_001)).encode()
    _zip(tmp_path / "big.zip", {"ratings.dat": body})
    lines = read_zip_lines(spark, str(tmp_path))
    stats = lines.selectExpr("count(*) c", "count(distinct line_no) d", "min(line_no) lo",
                             "max(line_no) hi", "max_by(line, line_no) last").first()
    assert (stats.c, stats.d, stats.lo, stats.hi) == (200_000, 200_000, 1, 200_000)
    assert stats.last == "200000::200000::3::201000"


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_drop_lines_round_trip_through_zip(spark, data_root, tmp_path, scale):
    """Every line of the given table, zipped per archive and read back, is unchanged."""
    table = f"{data_root}/{scale}/drop_lines.parquet"
    rows = duckdb.sql(f"SELECT archive, member, line_no, line, received_at FROM '{table}' "
                      "ORDER BY archive, member, line_no").fetchall()
    archives: dict[str, dict[str, list[str]]] = {}
    arrival = {}
    for archive, member, _, line, received in rows:
        archives.setdefault(archive, {}).setdefault(member, []).append(line)
        arrival[archive] = received
    for archive, members in archives.items():
        _zip(tmp_path / archive, {m: "".join(f"{x}\n" for x in lines).encode()
                                  for m, lines in members.items()}, arrival[archive])
    got = read_zip_lines(spark, str(tmp_path))
    assert _lines(got) == sorted((a, m, n, x) for a, m, n, x, _ in rows)
    seconds = {(r.archive, int(r.received_at.timestamp())) for r in got.collect()}
    assert seconds == {(a, int(t.timestamp())) for a, t in arrival.items()}


def test_zip_stream_reads_each_archive_once(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    _zip(inbox / "drop-1.zip", {"ratings.dat": b"1::1::4::100\n2::1::5::200\n"})
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "ck")

    def run():
        query = (stream_zip_lines(spark, str(inbox)).writeStream.format("parquet")
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True)
                 .start(out))
        query.awaitTermination(120)

    run()
    _zip(inbox / "drop-2.zip", {"ratings.dat": b"3::2::1::300\n"})
    run()
    run()
    got = sorted((r.archive, r.line_no) for r in spark.read.parquet(out).collect())
    assert got == [("drop-1.zip", 1), ("drop-1.zip", 2), ("drop-2.zip", 1)]


def test_extracted_dat_files(spark, tmp_path):
    # Made-up extracted files, with a bad line and surplus separators.
    (tmp_path / "ratings.dat").write_text("1::10::4.5::978300760\n1::11::6::978300761\n\n")
    (tmp_path / "movies.dat").write_text("10::Heat (1995)::Action|Crime\nx::Bad::Drama\n"
                                         "12::A::B::C\n")
    rated = read_rating_text(spark, str(tmp_path / "ratings.dat"))
    got = sorted((r.line, r.reason, r.rating) for r in rated.collect())
    assert got == [("", "empty", None), ("1::10::4.5::978300760", None, 4.5),
                   ("1::11::6::978300761", "bad_rating", None)]
    movies = read_catalogue_text(spark, str(tmp_path / "movies.dat"))
    assert sorted((r.movie_id or -1, r.raw_title, r.genres) for r in movies.collect()) == [
        (-1, "Bad", "Drama"), (10, "Heat (1995)", "Action|Crime"), (12, "A", "B::C")]


def _zipped(members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return out.getvalue()


def test_damaged_archives_stop_nothing_and_are_set_aside(spark, tmp_path):
    # Made-up deliveries; each damaged one has good lines that must not come out.
    text = "".join(f"{k}::{k % 9}::4::{1000 + k}\n" for k in range(3000)).encode()
    whole = _zipped({"ratings.dat": text, "movies.dat": b"1::A (1999)::Drama\n"})
    damaged = bytearray(whole)
    damaged[300:340] = bytes(40)
    second = bytearray(_zipped({"ratings.dat": b"1::1::4::100\n", "README.txt": text}))
    second[200:240] = bytes(40)
    files = {
        "good.zip": _zipped({"x/y/ratings.dat": b"1::2::4::100\r\n\nbad\n2::2::9::100\n3::2::5::300",
                             "._ratings.dat": b"9::9::5::900\n", "ratings.dat": b"7::7::1::700\n",
                             "x/movies.dat": b"1::A (1999)::Drama\nno id\n\n", "x/": b""}),
        "again.zip": _zipped({"ratings.dat": b"7::7::1::700\n7::7::1::700\n"}),
        "no_ratings.zip": _zipped({"movies.dat": b"2::B::\n"}),
        "empty.zip": b"", "cut.zip": whole[:len(whole) // 2], "damaged.zip": bytes(damaged),
        "page.zip": b"<html>not found</html>", "second_member.zip": bytes(second),
    }
    rows = [(name, ARRIVAL, bytearray(content)) for name, content in files.items()]
    spark.createDataFrame(rows, DROP_ARCHIVES_SCHEMA).write.parquet(f"{tmp_path}/drop_archives.parquet")
    found = {name: df.collect() for name, df in plans.archive_tables(spark, str(tmp_path)).items()}
    assert sorted((r.archive, r.member, r.line_no, r.user_id) for r in found["ratings"]) == [
        ("again.zip", "ratings.dat", 1, 7), ("again.zip", "ratings.dat", 2, 7),
        ("good.zip", "ratings.dat", 1, 7), ("good.zip", "x/y/ratings.dat", 1, 1),
        ("good.zip", "x/y/ratings.dat", 5, 3)]
    assert sorted((r.line_no, r.reason) for r in found["bad_ratings"]) == [
        (3, "field_count"), (4, "bad_rating")]
    assert sorted((r.archive, r.movie_id) for r in found["movies"]) == [
        ("good.zip", 1), ("no_ratings.zip", 2)]
    assert [(r.archive, r.line) for r in found["bad_movies"]] == [("good.zip", "no id")]
    assert {r.archive for r in found["bad_archives"]} == {
        "empty.zip", "cut.zip", "damaged.zip", "page.zip", "second_member.zip"}
    assert all(r.reason for r in found["bad_archives"])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_archive_ratings_equal_a_plain_reading(spark, data_root, scale):
    """Every delivered archive, read by one loop with the parsing rules spelled out again."""
    table = f"{data_root}/{scale}/drop_archives.parquet"
    expected = []
    for archive, content in duckdb.connect().execute(f"SELECT archive, content FROM '{table}'").fetchall():
        try:
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                members = {name: zf.read(name) for name in zf.namelist()}
        except Exception:
            continue
        for name, data in members.items():
            if name.split("/")[-1] != "ratings.dat":
                continue
            for number, line in enumerate(data.decode().split("\n"), 1):
                line = line.removesuffix("\r")
                parts = [x.strip(" ") for x in line.split("::" if "::" in line else "\t")]
                if (len(parts) == 4 and re.fullmatch(r"[0-9]+;[0-9]+;[0-9]+(\.[0-9]+)?;[0-9]+", ";".join(parts))
                        and float(parts[2]) * 2 in range(1, 11) and int(parts[3]) > 0):
                    expected.append((archive, name, number, int(parts[0]), int(parts[1]),
                                     float(parts[2]), int(parts[3])))
    found = plans.ingest_zip_archives(spark, f"{data_root}/{scale}").drop("received_at").collect()
    assert expected and sorted(map(tuple, found)) == sorted(expected)
