"""Small document tables for tests. All texts, names and numbers are made up."""

ODD_TEXTS = [
    None, "", " \n\t ", "one", "a b c d", "a b c d e f", "x" * 5000, "word " * 3000, "café   naïve x", "a\x1cb !\x1c \x85 c",
    "line one two\nline one two\n\nother line\nline one two", "tail with spaces   ", "\n\nlead", "\U0001f600 smile \U0001f600", "same text here", "same text here",
    "<|endoftext|> inside<|endoftext|>word", "It's we'll THEY'D 12 345", "mixed ᠎ mark ᠎", "a　b  c   d",
]


def documents(spark, texts=ODD_TEXTS, first_id=0):
    """A documents table with an extra column whose name clashes with result columns."""
    rows = [(first_id + k, text, None, "src0", len(text or ""), "clash") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, length string")
