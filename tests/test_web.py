"""Tests for page fetching, using a fake HTTP transport instead of the network."""

import io
from collections import Counter
from email import message_from_string
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl

import pytest

from boutframe.jobs.fetch import fetch_pages
from boutframe.jobs.ingest import ingest_increment
from boutframe.jobs.pages import key_page_stores
from boutframe.schemas import TABLE_SCHEMAS
from boutframe.sources.store import AppendTable
from boutframe.sources.tables import read_table
from boutframe.sources.web import NOT_REQUESTED, http_fetcher, http_get
from tests.helpers import add_input_file, assert_same_rows, values
from tests.made_up_site import card_page, fetch, fight_page, index_page


def test_fetcher_returns_errors_as_rows_and_retries_only_transient_failures(spark):
    request_counts = Counter()

    def fake_get(url):
        request_counts[url] += 1
        if url == "unreachable":
            raise URLError(f"attempt {request_counts[url]}")
        if url != "fine" and request_counts[url] == 1:
            raise HTTPError(url, {"busy": 503, "gone": 404}[url], "", None, None)
        return f"attempt {request_counts[url]}"

    urls_df = spark.createDataFrame(
        [("card", url) for url in ("fine", "busy", "gone", "unreachable")],
        "kind string, url string",
    )
    assert values(
        http_fetcher(pause_seconds=0, get=fake_get)(urls_df), "url", "html", "error"
    ) == [
        ("busy", "attempt 2", None),
        ("fine", "attempt 1", None),
        ("gone", None, "HTTP 404"),
        ("unreachable", None, "URLError: <urlopen error attempt 3>"),
    ]


@pytest.mark.parametrize(
    "url", ["file:///etc/hostname", "/relative/link", "ftp://stats.example/x"]
)
def test_http_get_rejects_non_http_urls(url):
    with pytest.raises(ValueError, match="HTTP"):
        http_get(url)


def test_http_get_percent_encodes_url_and_decodes_with_declared_charset(monkeypatch):
    def fake_urlopen(request, timeout):
        headers = message_from_string("Content-Type: text/html; charset=latin-1")
        return addinfourl(
            io.BytesIO(f"é {request.full_url}".encode("latin-1")),
            headers,
            request.full_url,
        )

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    assert (
        http_get("https://odds.example/?query=Änn+Lee%2C")
        == "é https://odds.example/?query=%C3%84nn+Lee%2C"
    )


def test_live_crawl_and_ingest_from_empty_directory(spark, tmp_path, monkeypatch):
    html_by_url = {
        "index": index_page("card"),
        "card": card_page("May 4, 2019", "1"),
        "fight-details/1": fight_page(),
    }
    monkeypatch.setattr(
        "boutframe.jobs.fetch.http_fetcher",
        lambda *_: http_fetcher(pause_seconds=0, get=html_by_url.get),
    )
    data_dir = str(tmp_path)
    assert (
        fetch_pages(
            spark, data_dir, data_dir, live=True, new_indexes=("index",)
        ).count()
        == 3
    )
    add_input_file(tmp_path, "fights_raw", [])
    assert values(ingest_increment(spark, data_dir, data_dir), "fighter_1_fighter") == [
        ("Ann Lee",)
    ]


@pytest.fixture
def site(tmp_path):
    for name in TABLE_SCHEMAS:
        add_input_file(tmp_path, name, [])
    add_input_file(
        tmp_path,
        "index_pages",
        [fetch("index", index_page("new", "seen", "down", "lost"))],
    )
    cards = [
        fetch("new", card_page("May 4, 2019")),
        fetch("seen", card_page("May 4, 2019")),
        fetch("down", None),
    ]
    add_input_file(tmp_path, "card_pages", cards)
    add_input_file(tmp_path, "fights_raw", [{"index_url": "index", "cards": "seen"}])
    return str(tmp_path), str(tmp_path / "store")


def test_crawl_follows_links_from_page_store_keyed_by_url(spark, site, tmp_path):
    data_dir = site[0]
    key_page_stores(spark, data_dir, data_dir, kinds=("card",))
    add_input_file(
        tmp_path, "card_pages", [fetch("lost", card_page("May 4, 2019", "1"))]
    )
    assert values(
        fetch_pages(spark, data_dir, data_dir).filter("kind = 'fight'"), "url"
    ) == [("fight-details/1",)]


def test_offline_crawl_reports_required_pages_and_failures_without_adding_pages(
    spark, site
):
    assert values(fetch_pages(spark, *site), "url", "status") == [
        ("down", "failed"),
        ("index", "stored"),
        ("lost", "never_fetched"),
        ("new", "stored"),
    ]
    assert_same_rows(*(read_table(spark, data_dir, "card_pages") for data_dir in site))
    assert (
        values(AppendTable(spark, site[1], "fetch_log").read(), "error")
        == [(NOT_REQUESTED,)] * 4
    )


def test_crawl_follows_seed_url_and_appends_to_copy_with_new_fetch_ids(
    spark, site, monkeypatch
):
    html_by_url = {
        "seed": index_page("far"),
        "far": card_page("May 5, 2019", "1"),
        "fight-details/1": fight_page(),
    }
    monkeypatch.setattr(
        "boutframe.jobs.fetch.http_fetcher",
        lambda *_: http_fetcher(1, 0, get=html_by_url.__getitem__),
    )
    required_pages_df = fetch_pages(spark, *site, live=True, new_indexes=("seed",))
    assert {
        url
        for (url,) in values(
            required_pages_df.filter("status = 'never_fetched'"), "url"
        )
    } == {*html_by_url, "lost"}

    input_df, output_df = (
        read_table(spark, data_dir, "card_pages") for data_dir in site
    )
    added_rows = values(output_df.exceptAll(input_df), "url", "html")
    assert added_rows == [
        ("down", None),
        ("far", html_by_url["far"]),
        ("lost", None),
        ("new", None),
    ]
    assert (input_df.count(), output_df.select("fetch_id").distinct().count()) == (3, 7)
    assert values(read_table(spark, site[1], "fight_pages"), "html") == [
        (fight_page(),)
    ]
