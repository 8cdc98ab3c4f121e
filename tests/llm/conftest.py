import pytest


@pytest.fixture(scope="session")
def corpus(spark):
    """Made-up documents with odd rows: null and empty texts, copies, near copies, a very long text, clashing columns."""
    base = [f"word{i} item{i * 7 % 83}" for i in range(60)]
    text = " ".join(base)
    near = " ".join([*base[:-1], "another ending"])
    junk = " ".join(["$$$ ***"] * 40)
    rows = [(1, text), (2, text.upper()), (3, near), (4, None), (5, ""), (6, "just three words"), (7, "Just three  words"), (8, junk),
            (9, " ".join(f"{i}x" for i in range(40_000))), (None, text), (11, " \n\t ")]
    return spark.createDataFrame([(i, t, None if i == 3 else "en", "here", 5, 0.5) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n long, rules double")
