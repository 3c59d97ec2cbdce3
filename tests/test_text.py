"""Token, n-gram and code rules on small hand-built rows, including odd ones."""

from __future__ import annotations


from langsieve.functions.text import char_grams, gram_text, is_blank, normalize_code, tokens


def _tokens(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    return [r.words for r in df.select("i", tokens("text").alias("words")).orderBy("i").collect()]


def test_tokens_follow_whitespace_split_rules(spark):
    texts = ["A,b\tC.\nD", " a  b  ", "", "   ", "a\xa0b", "a\x0bb", "İI", None, "a\u0085"]
    got = _tokens(spark, texts)
    assert got[0] == ["a,b", "c.", "d"]
    assert got[1] == ["", "a", "", "b"]
    assert got[2] == [""]
    assert got[3] == []
    assert got[4] == ["a\xa0b"]  # no-break space is not white space
    assert got[5] == ["a", "b"]  # vertical tab is
    assert got[6] == ["i̇i"]
    assert got[7] == [""]  # null reads as ''
    assert got[8] == ["a\u0085"]


def test_tokens_match_stock_tokenizer(spark):
    from pyspark.ml.feature import Tokenizer

    texts = ["Hello  World ", "\tTab\tlead", "x", "ÇAĞ İstanbul", "a b\n\n", "   x   "]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    stock = Tokenizer(inputCol="text", outputCol="w").transform(df).orderBy("i").collect()
    ours = _tokens(spark, texts)
    assert [r.w for r in stock] == ours


def test_char_grams_cover_all_overlapping_substrings(spark):
    df = spark.createDataFrame([("Ab, c!",), ("",), ("123 !!",), (None,)], "text string")
    rows = df.select(char_grams(gram_text("text")).alias("g")).collect()
    # "Ab, c!" -> "ab c " ; grams of 1..3 code points without all-space ones
    assert sorted(rows[0].g) == sorted(["a", "b", "c", "ab", "b ", " c", "c ", "ab ", "b c", " c "])
    assert rows[1].g == []
    assert rows[2].g == []  # letterless text has only a space
    assert rows[3].g == []


def test_gram_text_uses_first_code_points_only(spark):
    text = "é" * 1999 + "xy"
    df = spark.createDataFrame([(text,)], "text string")
    prepared = df.select(gram_text("text", 2000).alias("p")).first().p
    assert prepared == "é" * 1999 + "x"


def test_normalize_code_and_blank(spark):
    df = spark.createDataFrame([(" TR",), ("tr\n",), ("Tr",), (None,), ("de",)], "c string")
    assert [r.n for r in df.select(normalize_code("c").alias("n")).collect()] == ["tr", "tr", "tr", "unk", "de"]
    df2 = spark.createDataFrame([(None,), ("",), (" \t\n",), ("\xa0",), ("a",)], "t string")
    assert [r.b for r in df2.select(is_blank("t").alias("b")).collect()] == [True, True, True, False, False]


def test_gram_text_can_read_whole_texts(spark):
    text = "é" * 1999 + "xy"
    df = spark.createDataFrame([(text,)], "text string")
    assert df.select(gram_text("text", None).alias("p")).first().p == text
