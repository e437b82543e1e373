"""Web archives by exact round trips, page languages by held-out texts."""

import hashlib
import random

from pyspark.sql import functions as F

from sparktext.llm import archives, language, queries
from sparktext.session import read_table, run_folder


def test_archives_return_what_was_written(spark):
    rng = random.Random(3)
    big = "".join(rng.choices("abc <p>é", k=5000))
    pages = [(i, f"http://h{i}.example/a b\r\nX: y", big[i * 3:] + str(i)) for i in range(40)]
    pages += [(50, None, big), (51, "u", big), (49, "u", big), (52, "u", None), (53, "u", ""), (54, "u", "same"), (55, "u", "same")]
    folder = run_folder(spark, "archives-test")
    rows = spark.createDataFrame(pages, "id long, url string, html string")
    archives.write_archives(rows.repartition(3), "id", "url", "html", folder)
    got = {int(r.record_key): r for r in archives.read_archives(spark, folder, True).collect()}
    assert set(got) == {p[0] for p in pages} and not any(r.problem for r in got.values())
    for i, _, text in pages:
        data = (text or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        refers_to = "51" if i in (49, 50) else None
        assert (got[i].refers_to, got[i].record_type) == (refers_to, "revisit" if refers_to else "response")
        assert refers_to or bytes(got[i].payload) == data


def test_pages_without_an_id_come_back(spark):
    tables = run_folder(spark, "pages-test")
    page = "long page " * 200
    rows = [(None, "u", page), (None, "u", page), (3, "u", page), (None, None, None)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tables}/pages.parquet")
    got = queries.archived_pages(spark, tables).collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to or 0, r.payload_bytes) for r in got) == [
        (0, "response", 0, 0), (0, "revisit", 3, 2000), (0, "revisit", 3, 2000), (3, "response", 0, 2000)]


def test_empty_tables_and_damaged_archives(spark):
    folder = run_folder(spark, "archives-test")
    none = spark.createDataFrame([], "id long, url string, html string")
    archives.write_archives(none, "id", "url", "html", folder)
    assert archives.read_archives(spark, folder).count() == 0
    record = archives._record("response", "1", "u", 4, hashlib.sha1(b"page").hexdigest(), "2026-01-01T00:00:00Z", b"page")
    frame = archives._compressor(b"").compress(record)
    assert archives.parse_record(record)["problem"] is None
    for damaged in (record[:-6], record.replace(b"page", b"pago"), b"WARC/1.1\r\n\r\n", None):
        assert archives.parse_record(damaged)["problem"]
    assert [data for _, data in archives._frames(memoryview(frame + frame[:-5]))] == [record, None]


def test_languages_of_held_out_texts(spark, tables_dir):
    documents = read_table(spark, tables_dir, "documents").where(F.length("text") > 200)
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = language.fit(documents.where(~held_out), "doc_id", "text", "lang")
    pages = documents.where(held_out).select(
        "doc_id", "lang", F.lit("https://a.example.org/x").alias("url"),
        F.concat(F.lit("<html lang=en><script>var a</script><p>"), "text").alias("html"))
    got = language.identify(pages, "doc_id", "url", "html", model).join(pages.select("doc_id", "lang"), "doc_id")
    assert got.where("language = lang").count() >= 0.97 * got.count() > 0


def test_other_evidence_decides_pages_without_text(spark):
    # Invented sentences of two languages.
    rows = [(i, "the cat and the dog with the hat", "en") for i in range(5)] + [(i + 9, "der Hund und die Katze mit dem Hut", "de") for i in range(5)]
    model = language.fit(spark.createDataFrame(rows, "id long, t string, l string"), "id", "t", "l")
    pages = [(i, "http://x.example.de/", "<html lang='de'>der Hund und die Katze mit dem Hut") for i in range(20)]
    pages += [(i + 30, "http://y.example.com/", "<html lang=\"en\">the cat and the dog with the hat") for i in range(20)]
    pages += [(90, "http://x.example.de/2", None), (91, None, "<html lang='de'>"), (92, None, ""), (92, "not a url", "the cat with the hat")]
    got = language.identify(spark.createDataFrame(pages, "id long, url string, html string"), "id", "url", "html", model)
    found = {(r.id, r.language) for r in got.collect()}
    assert {(0, "de"), (30, "en"), (90, "de"), (91, "de"), (92, "en")} <= found and got.count() == len(pages)
    assert language.identify(got.where("id < 0").selectExpr("id", "host url", "host html"), "id", "url", "html", model).count() == 0


def test_malformed_pages_take_no_longer_per_character():
    for mark in ("<!-- x ", "<script ", "<html ", "<", "<style>a</script>"):
        page = "Hello " + mark * 300_000  # made up: none of these is ever closed
        assert language.visible_text(page).startswith("Hello ")
        assert language.DECLARED.search(page) is None
    page = "a<b>c</b><!-- d <p> -->e<SCRIPT x>f</script >g<style>h</style>&amp;<!-- i"
    assert language.visible_text(page).split() == ["a", "c", "e", "g", "&<!--", "i"]
