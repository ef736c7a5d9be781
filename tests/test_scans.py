"""Raw text scans: line endings, field rules, encodings and malformed input."""

import os
import re

import pytest
from pyspark.sql import functions as F

from kestrel.sources import text


def write_bytes(folder, data: bytes):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "part-0.txt"), "wb") as fh:
        fh.write(data)
    return folder


def test_text_lines_accept_lf_crlf_and_lone_cr(spark, scratch):
    folder = write_bytes(f"{scratch}/t", b"one\r\n  two \n\n\t\nthree\rfour\n")
    got = [r.line for r in text.scan_text_lines(spark, folder).collect()]
    assert sorted(got) == sorted(["one", "  two ", "", "\t", "three", "four"])


def test_whitespace_records_keep_rating_text(spark, scratch):
    lines = ["1\t10\t 4\t100", "2\t11\t4 \t", "3\t12\t\t200", "4\t13\t\t", "5 14  3.0  9"]
    folder = write_bytes(f"{scratch}/w", ("\n".join(lines) + "\n").encode())
    got = sorted(tuple(r) for r in text.scan_whitespace_delimited(spark, folder).collect())
    assert got == [(1, 10, "4"), (2, 11, "4"), (3, 12, "200"), (4, 13, None), (5, 14, "3.0")]


def test_whitespace_records_fail_on_bad_ids(spark, scratch):
    folder = write_bytes(f"{scratch}/w", b"1\t10\t4\t1\nx\t10\t4\t1\n")
    with pytest.raises(Exception, match="user_id"):
        text.scan_whitespace_delimited(spark, folder).collect()


@pytest.mark.parametrize("field", ["12 ", " 12", "12\u2028", "1 2", "+"])
def test_comma_records_fail_on_padded_or_malformed_numbers(spark, scratch, field):
    # A number with padding or a trailing line separator is not an integer field.
    line = f"1,Ann,{field},5\n2,Bo,30,7\n"
    folder = write_bytes(f"{scratch}/c", line.encode())
    with pytest.raises(Exception, match="age"):
        text.scan_comma_delimited(spark, folder).collect()


def test_comma_records_read_empty_numbers_as_null(spark, scratch):
    folder = write_bytes(f"{scratch}/c", b"1,Ann ,,5\n2,Bo,30,\n3,Cy,-4,+7\n")
    got = sorted(tuple(r) for r in text.scan_comma_delimited(spark, folder).collect())
    assert got == [(1, "Ann ", None, 5), (2, "Bo", 30, None), (3, "Cy", -4, 7)]


def test_adjacency_skips_blank_lines_and_keeps_repeats(spark, scratch):
    folder = write_bytes(f"{scratch}/a", b" 1 2 2 1 \n\n   \n3\n1 5\n")
    got = sorted((r.hero_id, r.linked) for r in text.scan_adjacency(spark, folder).collect())
    assert got == [(1, [2, 2, 1]), (1, [5]), (3, [])]


def test_adjacency_fails_on_bad_token(spark, scratch):
    folder = write_bytes(f"{scratch}/a", b"1 2 x\n")
    with pytest.raises(Exception, match="non-integer"):
        text.scan_adjacency(spark, folder).collect()


def test_adjacency_token_check_matches_token_by_token(spark):
    tokens = ["1", "23", "+4", "-5", "+", "-", "--6", "7-", "8+9", "x", "1.5", "\u0663", "0", "+-1"]
    lines = []
    for i, a in enumerate(tokens):
        for j, b in enumerate(tokens):
            lines.append(f"{a}{' ' if (i + j) % 2 else chr(9) + ' '}{b} 12")
    expected = {line: any(not re.fullmatch(r"[+-]?[0-9]+", t) for t in line.split()) for line in lines}
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = {r.line: r.bad for r in df.select("line", F.col("line").rlike(text._NON_INTEGER_TOKEN).alias("bad")).collect()}
    assert got == expected


def test_adjacency_reads_signed_ids(spark, scratch):
    folder = write_bytes(f"{scratch}/a", b"  +1 -2\t3  \n")
    got = [tuple(r) for r in text.scan_adjacency(spark, folder).collect()]
    assert got == [(1, [-2, 3])]


def test_latin1_lookups_keep_accents_and_empty_titles(spark, scratch):
    names = write_bytes(f"{scratch}/n", '7 "ÉCLAIR/ÂNE" \n8 ""\n9 plain\n'.encode("iso-8859-1"))
    got = sorted(tuple(r) for r in text.scan_quoted_lookup(spark, names).collect())
    assert got == [(7, '"ÉCLAIR/ÂNE"'), (8, ""), (9, "")]
    movies = write_bytes(f"{scratch}/m", "1|Señor  |x\n2||y\n".encode("iso-8859-1"))
    got = sorted(tuple(r) for r in text.scan_pipe_lookup(spark, movies).collect())
    assert got == [(1, "Señor  "), (2, "")]


def test_lookup_with_repeated_id_fails(spark, scratch):
    names = write_bytes(f"{scratch}/n", b'7 "A"\n7 "B"\n')
    with pytest.raises(Exception, match="more than once"):
        text.scan_quoted_lookup(spark, names).collect()
