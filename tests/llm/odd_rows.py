"""Small documents with every kind of odd row, made up for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice("alder birch cedar dogwood elm fir ginkgo hazel ivy juniper".split())
                    + str(rng.randrange(40)) for _ in range(words)).capitalize() + "."


def documents(spark, n: int = 60, seed: int = 3):
    """Ordinary texts, copies, near copies, an empty, a blank, a null and a very long text, and a column that clashes."""
    rng = random.Random(seed)
    texts = [" ".join(sentence(rng, rng.randrange(3, 12)) for _ in range(rng.randrange(2, 12))) for _ in range(n)]
    texts += [texts[0], texts[0], texts[1].upper(), texts[2] + " Extra end.", "", "  \n", None, "Word", "Две строки\nДве строки",
              " ".join(sentence(rng, 9) for _ in range(3000))]
    rows = [(i, t, rng.choice(["en", "de", None]), rng.choice(["web1", "web1", "book2", None]), "clash")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3), rows


def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
