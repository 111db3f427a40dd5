"""Playing back recorded answers of the inspection API.

``store_answers`` lays a table of recorded answers out as one small folder per request
and attempt below a shared folder; ``fetch`` then answers the requests of the paged data
source from there, so an earlier day can be read again exactly as the API served it,
failures included.
"""

from __future__ import annotations

import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REQUEST = ("served_on", "resource", "page_offset")


def store_answers(answers: DataFrame, root: str) -> None:
    """Write ``answers`` (served_on, resource, page_offset, attempt, answer_id, status, body) below ``root``."""
    order = Window.partitionBy(*REQUEST).orderBy("attempt", "answer_id")
    (answers.withColumn("page_offset", F.when(F.col("resource") == "count", F.lit(0)).otherwise(F.col("page_offset")))
     .withColumn("attempt", F.row_number().over(order))
     .select(*REQUEST, "attempt", "status", "body")
     .write.mode("errorifexists").partitionBy(*REQUEST, "attempt").parquet(root))


def fetch(url: str, params: dict[str, str], headers: dict[str, str]) -> tuple[int, str | None]:
    """The recorded answer to a request; ``url`` is ``<root>/served_on=<date>``.

    A request asked more often than it was recorded gets status 404.
    """
    resource, offset = ("count", "0") if "$select" in params else ("rows", params["$offset"])
    folder = f"{url}/resource={resource}/page_offset={offset}/attempt={headers['X-Attempt']}"
    if folder.startswith("file:"):
        folder = "/" + folder[len("file:"):].lstrip("/")
    store, path = fs.FileSystem.from_uri(folder)
    if store.get_file_info(path).type == fs.FileType.NotFound:
        return 404, None
    answer = ds.dataset(path, filesystem=store, format="parquet").to_table(columns=["status", "body"]).to_pylist()[0]
    return answer["status"], answer["body"]
