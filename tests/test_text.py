import random

from shelfmatch.functions import text
from tests import brute_force
from tests.support import evaluate_column

ALPHABET = "aB7 -.\t\n\x1f\x85\xa0\u2007\u202f\u2003\u3000\u200b\u0301éß٣²光😀𝐍"


def random_texts():
    rng = random.Random(1)
    return ["".join(rng.choices(ALPHABET, k=rng.randrange(9))) for _ in range(3000)]


def apply(spark, column_fn, texts):
    return evaluate_column(
        spark, column_fn("value"), "value string", [(value,) for value in texts]
    )


def test_normalize_removes_punctuation_without_adding_spaces(spark):
    texts = ["Acme QX-750 (Sil.ver)", " a  b ", "***", None]
    assert apply(spark, text.normalize, texts) == [
        "acme qx750 silver",
        " a  b ",
        "",
        None,
    ]


def test_tokenize_splits_only_on_breaking_whitespace(spark):
    texts = ["Acme QX-750,(Red)", "\xa0a\xa0b\xa0 c", "***", None]
    expected = [["acme", "qx750red"], ["a\xa0b", "c"], [], None]
    assert apply(spark, text.tokenize, texts) == expected


def test_normalize_matches_reference(spark):
    texts = random_texts() + ["İstanbul", "ΟΔΟΣ ΣΑ"]
    assert apply(spark, text.normalize, texts) == list(
        map(brute_force.normalize, texts)
    )


def test_space_joined_tokens_match_reference(spark):
    texts = random_texts()
    expected = [" ".join(brute_force.tokenize(value)) for value in texts]
    assert apply(spark, text.to_words, texts) == expected
    assert apply(spark, text.tidy_spaces, map(brute_force.normalize, texts)) == expected


def test_compact_code_ignores_separators_and_column_boundaries(spark):
    rows = [
        ("Orbit", "QX 750"),
        ("orbit QX", "-750"),
        (None, "Orbit-QX750"),
        (None, None),
    ]
    codes = evaluate_column(
        spark, text.compact_code("a", "b"), "a string, b string", rows
    )
    assert codes == ["orbitqx750"] * 3 + [""]


def test_explode_word_ngrams(spark):
    titles = spark.createDataFrame([("a b c d",), ("",), (None,)], "words string")
    ngrams = {row.run for row in text.explode_word_ngrams(titles, "words").collect()}
    assert ngrams == {"a", "b", "c", "d", "ab", "bc", "cd", "abc", "bcd"}


def test_explode_substrings_covers_every_offset_of_long_text(spark):
    value = "".join(random_texts())[:1000]
    df = spark.createDataFrame([(value,), ("ab",), (None,)], "value string")
    substrings = (
        text.explode_substrings(df, "value", 3).select("place", "piece").collect()
    )
    assert list(map(tuple, substrings)) == [
        (pos, value[pos : pos + 3]) for pos in range(998)
    ]
