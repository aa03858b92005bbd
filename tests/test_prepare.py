from pyspark.sql import functions as F
from vectorlane.operators.prepare import anti_join_pending, card_representatives, first_definitions, first_lemmas

CARD_SCHEMA = "uuid string, name string, language string, type string, manaCost string, manaValue double, text string"


def card_rows():
    u = "00000000-0000-4000-8000-0000000000{:02d}".format
    return [
        (u(1), "Ember", "English", "Sorcery", "{R}", 1.0, "Deal 1."),
        (u(3), "Ember", "English", "Sorcery", "{1}{R}", 2.0, "Deal 2 damage."),
        (u(2), "Ember", "English", "Sorcery", None, 1.0, "Deal 3 damage."),
        (u(4), "Ember", "French", "Sorcery", "{R}", 1.0, "Inflige trois blessures."),
        (u(5), "Field", "English", "Land", None, 0.0, None),
        (u(6), "Blank", "English", "Land", None, 0.0, ""),
        (u(7), "Owl", "English", "Creature", "{U}", 1.0, "Draw."),
        (u(8), "Space", "English", "Land", None, 0.0, " "),
        (u(9), None, "English", "Land", None, 0.0, "Nameless."),
        (u(10).upper(), "Upper", "English", "Land", None, 0.0, "Loud."),
        (u(10).upper(), "Upper", "English", "Land", None, 0.0, "Loud."),
    ]


def test_card_representatives(spark):
    cards = spark.createDataFrame(card_rows(), CARD_SCHEMA)
    reps = {r.name: r for r in card_representatives(cards).collect()}
    assert set(reps) == {"Ember", "Owl", "Space", None, "Upper"}
    assert reps["Ember"].uuid.endswith("02") and reps["Ember"].manaCost is None
    assert reps["Upper"].uuid == reps["Upper"].uuid.lower()


def test_pending_names_null_safe(spark):
    cards = spark.createDataFrame(card_rows(), CARD_SCHEMA)
    stored = spark.createDataFrame([("x", "Owl"), ("y", None)], "uuid string, name string")
    reps = card_representatives(cards)
    plain = {r.name for r in anti_join_pending(reps, stored, "name").collect()}
    safe = {r.name for r in anti_join_pending(reps, stored, "name", null_safe=True).collect()}
    assert None in plain and None not in safe
    assert "Owl" not in plain and "Owl" not in safe


def test_first_definitions(spark):
    rows = [
        (0, "Word", "POS", "Definition"),
        (1, "cat", "n.", 'a "small"\nanimal, furry'),
        (2, "cat", "n.", "a whip"),
        (3, "run", "v.", "to go"),
        (4, "null", "n.", None),
        (5, "Cat", "n.", "upper"),
        (6, "cat ", "n.", "spaced"),
        (7, "dog", "N.", "wrong pos"),
        (8, None, "n.", "no word"),
    ]
    df = spark.createDataFrame(rows, "line_no long, word string, pos string, definition string")
    got = {r.word: (r.definition, r.line_no) for r in first_definitions(df).collect()}
    assert got == {"cat": ('a "small"\nanimal, furry', 1), "null": ("", 4), "Cat": ("upper", 5), "cat ": ("spaced", 6)}


def test_first_lemmas(spark):
    rows = [(1, "nan", "NOM", "s"), (2, "null", "NOM", "s"), (3, "nan", "NOM", "s"), (4, "x", "VER", "s"), (5, "y", "NOM", None)]
    df = spark.createDataFrame(rows, "row_no long, lemme string, cgram string, nombre string")
    assert {(r.word, r.row_no) for r in first_lemmas(df).collect()} == {("nan", 1), ("null", 2)}
