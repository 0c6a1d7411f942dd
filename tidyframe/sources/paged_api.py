"""A paged JSON API (``$limit`` / ``$offset``) read in parallel by Spark tasks.

The API reveals its length only through its first short page. Partition ``i``
of ``n`` therefore reads pages ``i, i + n, i + 2n, ...`` until its own first
page holding fewer than ``limit`` records: no total is needed, at most
``n - 1`` requests return empty pages, and ``n`` caps the load on the server.
Pages are requested with a fixed sort order so that the server's order cannot
shift between requests. An HTTP error raises, so Spark retries the task.

Register once per session, then read::

    spark.dataSource.register(PagedJsonApi)
    df = (spark.read.format("paged_json_api")
          .schema("account_number string, legal_name string")
          .option("url", "https://host/resource.json")
          .option("order", ":id")
          .option("partitions", 8)
          .load())

Instead of ``url`` and ``order``, ``url_template`` may name each page directly
with ``{offset}`` and ``{limit}`` placeholders. Each schema column is filled from
the record key of the same name (string values as in the JSON, nested objects as
JSON text); columns named ``page_offset`` and ``record_index`` receive the
record's page offset and 0-based position in its page. Executors must be able to
import this module.
"""

from __future__ import annotations

import json
import urllib.parse
import urllib.request
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

PAGE_OFFSET = "page_offset"
RECORD_INDEX = "record_index"


class PagedJsonApi(DataSource):
    @classmethod
    def name(cls) -> str:
        return "paged_json_api"

    def schema(self) -> str:
        raise ValueError("paged_json_api needs an explicit schema: .schema(...)")

    def reader(self, schema: StructType) -> DataSourceReader:
        return PagedJsonApiReader(schema, self.options)


class PageStride(InputPartition):
    def __init__(self, first_page: int, stride: int) -> None:
        super().__init__(first_page)
        self.first_page = first_page
        self.stride = stride


def page_url(options: dict, offset: int, limit: int) -> str:
    template = options.get("url_template")
    if template:
        return template.format(offset=offset, limit=limit)
    url, order = options.get("url"), options.get("order")
    if not url or not order:
        raise ValueError("paged_json_api needs url_template, or url with a sort order (option 'order')")
    query = urllib.parse.urlencode({"$limit": limit, "$offset": offset, "$order": order})
    return f"{url}{'&' if '?' in url else '?'}{query}"


def fetch_page(url: str, timeout: float) -> list:
    with urllib.request.urlopen(url, timeout=timeout) as response:
        body = json.loads(response.read().decode("utf-8"))
    if not isinstance(body, list):
        raise ValueError(f"page at {url} is not a JSON array")
    return body


def _text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


class PagedJsonApiReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict) -> None:
        self.columns = [field.name for field in schema.fields]
        self.options = dict(options)
        self.limit = int(self.options.get("limit", 1000))
        self.partitions_wanted = int(self.options.get("partitions", 4))
        self.timeout = float(self.options.get("timeout", 30))

    def partitions(self) -> list[InputPartition]:
        n = max(1, self.partitions_wanted)
        return [PageStride(i, n) for i in range(n)]

    def read(self, partition: PageStride) -> Iterator[tuple]:
        page = partition.first_page
        while True:
            offset = page * self.limit
            records = fetch_page(page_url(self.options, offset, self.limit), self.timeout)
            for index, record in enumerate(records):
                yield tuple(
                    offset if name == PAGE_OFFSET else index if name == RECORD_INDEX else _text(record.get(name))
                    for name in self.columns
                )
            if len(records) < self.limit:
                return
            page += partition.stride
