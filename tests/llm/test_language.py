import random

from pyspark.sql import functions as F

from tagpulse.llm.language import page_languages
from tests.llm.samples import documents

SOUNDS = {"aa": ["tho", "ing", "wha", "ery"], "bb": ["öst", "sch", "ung", "zei"], "cc": ["eau", "oui", "ège", "lle"]}


def text(rng, lang, size):
    return " ".join("".join(rng.choices(SOUNDS[lang], k=2)) for _ in range(size))


def test_accuracy_on_new_pages(spark):
    rng = random.Random(2)
    langs = [rng.choice(list(SOUNDS)) for _ in range(300)]
    docs = documents(spark, [text(rng, x, 60) for x in langs], lang=langs)
    truth, rows = {}, []
    for i in range(600):
        truth[i] = lang = rng.choice(list(SOUNDS))
        declared = lang if rng.random() < 0.9 else "aa"
        # A tenth of the pages have no text: only markup and host can tell their language.
        body = text(rng, lang, rng.randrange(3, 50)) if i % 10 else ""
        rows.append((i, f"http://www.{lang}{i % 4}.example.org/x", f'<html lang="{declared}"><script>tho ing</script><p>{body}</p></html>'))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumns({"host": F.lit(1), "text": F.lit(2)})
    found = {r.page_id: r.lang for r in page_languages(pages, docs).collect()}
    assert len(found) == 600
    assert sum(found[i] == truth[i] for i in truth) >= 590


def test_nulls_repeated_rows_and_empty_tables(spark):
    docs = documents(spark, ["thoing whaery", None, ""], lang=["aa", "bb", None])
    pages = spark.createDataFrame([(1, None, None), (1, None, None), (None, "no address", "<p>"), (2, "http://h/", "tho")],
                                  "page_id long, url string, html string")
    assert [r.lang for r in page_languages(pages, docs).collect()] == ["aa"] * 4
    assert [r.lang for r in page_languages(pages, docs.limit(0)).collect()] == [None] * 4
    assert page_languages(pages.limit(0), docs).count() == 0
