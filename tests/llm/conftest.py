import pytest

# Made-up texts: plain, repeated, almost repeated, empty, odd white space, one very long word.
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon".split()


def sentence(start, count, step=7):
    """Made-up text of ``count`` words; different starts and steps give different texts."""
    return " ".join(f"{WORDS[(start + i * step) % 20]}{(start * 31 + i * i * step) % 97}" for i in range(count))


@pytest.fixture(scope="session")
def odd_texts():
    long = sentence(1, 400)
    near = long.split()
    near[200] = "changed"
    return [
        None, "", " \t\n", "one", "One  TWO\nthree", long, long.upper(), " ".join(near), long, "x" * 70_000,
        sentence(2, 90) + "\n" + sentence(3, 60), sentence(4, 30) + " " + sentence(3, 60), sentence(5, 49), sentence(5, 49),
        "é\U0001f600   中文 café", "one",
        "end<|endoftext|> of text",
    ]


@pytest.fixture(scope="session")
def documents(spark, odd_texts):
    """The texts with ids in falling order, and columns whose names operators use themselves."""
    rows = [(100 - i, text, "en", f"s{i}", i) for i, text in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, hash string, n long").repartition(3)


@pytest.fixture(scope="session")
def texts(documents):
    return {r["doc_id"]: r["text"] for r in documents.collect()}


@pytest.fixture(scope="session")
def nothing(spark, documents):
    return documents.limit(0)
