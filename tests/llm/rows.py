"""Small document tables that the tests build, odd rows included."""

LONG = "long text of many words, " * 3000
# Texts made up for the tests.
TEXTS = [
    None, "", "  \n\t ", "one", "one two", "The cat sat on the mat.", "the  CAT sat on the mat.", "The cat sat on the mat.",
    "É accents ñ und ß\nzwei Zeilen\n\nzwei Zeilen", "日本語 テキスト 😀 and more", "tab\tand\x0bvertical\x0cform\rreturn",
    LONG, LONG + "with another end", "a a a a a a a a", "#### |||| $$$$ %%%%", "<|endoftext|> inside <|endoftext|>",
]


def documents(spark, texts=None):
    """Documents with a repeated row, and columns whose names the operators also use."""
    rows = [(k, t, "en" if k % 3 else None, f"src{k % 4}", len(t or ""), "mine", 7.0) for k, t in enumerate(texts or TEXTS)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, kind string, score double"
    return spark.createDataFrame([*rows, rows[5 % len(rows)]], schema)


def no_documents(spark):
    return documents(spark).limit(0)
