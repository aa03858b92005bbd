import io
import os
import zipfile

import duckdb
import pytest

from vectorlane.sources.jdbc import key_ranges, range_starts_sql
from vectorlane.sources.text_files import read_dictionary_csv, read_lexicon_zip, read_zipped_tsv


def test_dictionary_csv_by_position(spark, workdir):
    long_field = "x" * 200_000
    first = 'word,pos,def\ncat,n.,"a ""small""\nanimal, furry"\ncat,n.,a whip\n'
    second = 'run,v.,to go\r\nnull,n.,""\r\nlonely\r\n"big",n.,"' + long_field + '"\r\n'
    os.makedirs(workdir, exist_ok=True)
    with open(os.path.join(workdir, "part-0.csv"), "w", newline="") as f:
        f.write(first)
    with open(os.path.join(workdir, "part-1.csv"), "w", newline="") as f:
        f.write(second)
    rows = [tuple(r) for r in read_dictionary_csv(spark, workdir).orderBy("seq").collect()]
    assert rows[0] == (0, "word", "pos", "def")
    assert rows[1] == (1, "cat", "n.", 'a "small"\nanimal, furry')
    assert rows[2] == (2, "cat", "n.", "a whip")
    assert rows[3] == (3, "run", "v.", "to go")
    assert rows[4] == (4, "null", "n.", "")
    assert rows[5] == (5, "lonely", None, None)
    assert rows[6][:3] == (6, "big", "n.") and len(rows[6][3]) == 200_000


def test_lexicon_from_many_zips(spark, workdir):
    header = "ortho\tlemme\tcgram\tgenre\tnombre\tfreq\n"
    members = [
        header + "chats\tchat\tNOM\tm\tp\t12.5\nnan\tnan\tNOM\t\ts\t\n",
        header + "nulle\tnull\tNOM\tf\ts\t0.1\ncafé\tcafé\tNOM\tm\ts\t3.0\n",
    ]
    for i, text in enumerate(members):
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            archive.writestr("notes.txt", "not a lexicon\n")
            archive.writestr("lexicon.tsv", text)
        with open(os.path.join(workdir, f"lex-{i}.zip"), "wb") as f:
            f.write(buffer.getvalue())
    got = sorted(tuple(r) for r in read_lexicon_zip(spark, workdir).collect())
    small_batches = read_zipped_tsv(spark, workdir, "lexicon.tsv", batch_lines=1)
    assert sorted(tuple(r) for r in small_batches.drop("_path", "_line").collect()) == got
    assert sorted(r["_line"] for r in small_batches.collect()) == [0, 0, 1, 1]
    assert got == sorted([
        ("chats", "chat", "NOM", "m", "p", 12.5),
        ("nan", "nan", "NOM", None, "s", None),
        ("nulle", "null", "NOM", "f", "s", 0.1),
        ("café", "café", "NOM", "m", "s", 3.0),
    ])


@pytest.mark.parametrize("kind", ["uuid", "varchar"])
def test_key_ranges_are_balanced_and_cover_every_key_once(kind):
    con = duckdb.connect()
    # Keys crowd together at the start of their range; one is missing.
    con.execute(f"CREATE TABLE cards AS SELECT CAST(printf('00000000-0000-4000-8000-%012x', i * i) AS {kind}) AS uuid FROM range(1000) t(i)")
    con.execute("INSERT INTO cards VALUES (NULL)")
    starts = [str(row[0]) for row in con.execute(range_starts_sql("cards", "uuid", 16) + " ORDER BY uuid").fetchall()]
    sizes = [con.execute(f"SELECT count(*) FROM cards WHERE {clause}").fetchone()[0] for clause in key_ranges("uuid", starts)]
    assert sum(sizes) == 1001 and len(sizes) == 16 and max(sizes) <= 64


def test_key_ranges_of_few_or_odd_keys():
    assert key_ranges("word", []) == key_ranges("word", ["a"]) == ["1 = 1"]
    assert key_ranges("word", ["a", "it's", "it's"]) == ["word < 'it''s' OR word IS NULL", "word >= 'it''s'"]
