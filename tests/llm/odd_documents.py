"""Small tables of odd documents, all made up for the tests."""

import random

WORDS = ["the", "The", "of", "x1", "é", "日本", "###", "a|b", "don't", "\x1cq", "word,", "word.", "ÀB"]


def odd_texts(n: int = 120) -> list:
    """Null, empty, white space, repeated and very long texts, then random mixes of words and white space."""
    rng = random.Random(5)
    fixed = [None, "", " ", "\n", "a", "  a", "a ", "a\n \nb", "a  b", "same line\nsame line\n same line", "same text", "same text",
             "a b c a b c", "a" * 3000, "one long text " * 4000, "\n\n\n", "tab\tand\x0bothers\x0c\r\nend"]
    return fixed + ["".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", "\n", "  ", "\t", " \n"])
                            for _ in range(rng.randint(1, 90))) for _ in range(n - len(fixed))]


def odd_documents(spark, texts=None):
    """The documents table with these texts, clashing extra columns, and nulls in every other column."""
    rows = [(i, t, None, "src0" if i % 3 else None, None, "extra", i % 2 == 0) for i, t in enumerate(odd_texts() if texts is None else texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, failures string, kept boolean")


def write_documents(docs, folder) -> str:
    docs.write.mode("overwrite").parquet(f"{folder}/documents.parquet")
    return str(folder)
