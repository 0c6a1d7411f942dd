"""The parallel paged-API reader, served from page files through file:// URLs."""

import json

import pytest

from tidyframe.sources.paged_api import PagedJsonApi, page_url


def _serve(folder, records, limit, spare_pages):
    """Write one file per page as the API would return it, plus empty pages past the end."""
    pages = len(records) // limit + 1 + spare_pages
    for page in range(pages):
        chunk = records[page * limit : (page + 1) * limit]
        (folder / f"page-{page * limit}.json").write_text(json.dumps(chunk), encoding="utf-8")
    return "file://" + str(folder) + "/page-{offset}.json"


@pytest.mark.parametrize("total", [0, 999, 1000, 2500])
@pytest.mark.parametrize("partitions", [1, 3])
def test_reads_every_record_once(spark, tmp_path, total, partitions):
    records = [{"id": str(i), "name": f"n{i % 7}", "loc": {"lat": "41.1"}} for i in range(total)]
    template = _serve(tmp_path, records, 1000, partitions)
    spark.dataSource.register(PagedJsonApi)
    df = (
        spark.read.format("paged_json_api")
        .schema("id string, name string, loc string, page_offset bigint, record_index int")
        .option("url_template", template)
        .option("partitions", partitions)
        .load()
    )
    rows = df.collect()
    assert sorted(r.id for r in rows) == sorted(str(i) for i in range(total))
    assert all(r.page_offset == int(r.id) // 1000 * 1000 and r.record_index == int(r.id) % 1000 for r in rows)
    assert all(r.loc == '{"lat":"41.1"}' for r in rows)


def test_missing_page_fails_the_read(spark, tmp_path):
    spark.dataSource.register(PagedJsonApi)
    df = (
        spark.read.format("paged_json_api")
        .schema("id string")
        .option("url_template", "file://" + str(tmp_path) + "/absent-{offset}.json")
        .option("partitions", 1)
        .load()
    )
    with pytest.raises(Exception):
        df.collect()


def test_http_url_carries_limit_offset_and_order():
    url = page_url({"url": "https://example.invalid/r.json", "order": ":id"}, 2000, 1000)
    assert url == "https://example.invalid/r.json?%24limit=1000&%24offset=2000&%24order=%3Aid"
    with pytest.raises(ValueError):
        page_url({"url": "https://example.invalid/r.json"}, 0, 1000)
