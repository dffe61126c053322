"""Small corpora made up for the tests, with the odd rows every operator must take."""

SCHEMA = "doc_id long, text string, lang string, score double, fp string, row string"
LONG = "one long text " * 20_000

ODD = [
    (1, "the cat sat on the mat", "en", 1.0, "a", "x"),
    (2, "the cat sat on the mat", "en", None, "b", None),
    (3, None, None, 2.0, None, "y"),
    (4, "", "en", None, "c", "z"),
    (5, "a  double   space\n and a tail \n ", "en", 0.0, "d", "w"),
    (6, LONG, "en", 0.5, "e", "v"),
    (7, "été naïve 漢字 🙂", "fr", 0.5, "f", "u"),
    (7, "été naïve 漢字 🙂", "fr", 0.5, "f", "u"),
    (None, "no id here", None, None, None, None),
]


def odd_docs(spark):
    """Nulls in every column, repeated rows, and columns named like the operators' own."""
    return spark.createDataFrame(ODD, SCHEMA).repartition(3)


def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
