"""Small document tables with the odd rows that every operator has to bear."""

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, found string, keep_id string"


def documents(spark, texts, first_id=1):
    """One row per text, with columns whose names operators use themselves."""
    rows = [(i, t, "en" if i % 2 else None, "a" if i % 3 else None, None, "x", "y") for i, t in enumerate(texts, first_id)]
    return spark.createDataFrame(rows, DOCS)


ODD_TEXTS = [None, "", " \n", "word", "word", "Ähre 12.", "\U0001f600", "a b c " * 20_000]
