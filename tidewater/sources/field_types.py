"""Fields and value types that responses really hold, to find schema drift."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.responses import read_responses, with_parse_status

COUNTS = "data_type string, path string, value_type string, occurrences bigint, responses bigint"


def field_types(responses: DataFrame) -> DataFrame:
    """Values per path and type over all usable bodies.

    Objects of any depth and repeated keys count, so bodies are walked in
    Python.  Each batch gives one row per path and type.
    """

    def kinds(body: str) -> Counter:
        # Objects become tuples of pairs and numbers stand for their kind, whatever their size.
        tree = json.loads(body, object_pairs_hook=tuple, parse_int=lambda _: 0, parse_float=lambda _: 0.5)
        names = {tuple: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "decimal"}
        found, open_values = Counter(), list(tree)
        while open_values:
            path, value = open_values.pop()
            found[path, names[type(value)]] += 1
            if isinstance(value, tuple):
                open_values += [(f"{path}.{key}", below) for key, below in value]
            elif isinstance(value, list):
                open_values += [(f"{path}[]", below) for below in value]
        return found

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values, holders = Counter(), Counter()
            for data_type, body in zip(batch["data_type"], batch["body"]):
                for key, n in kinds(body).items():
                    values[data_type, *key] += n
                    holders[data_type, *key] += 1
            rows = [(*key, n, holders[key]) for key, n in values.items()]
            yield pd.DataFrame(rows, columns=["data_type", "path", "value_type", "occurrences", "responses"])

    usable = with_parse_status(responses).where("ok").select("data_type", "body")
    counts = usable.mapInPandas(walk, COUNTS).groupBy("data_type", "path", "value_type")
    return counts.agg(F.sum("occurrences").alias("occurrences"), F.sum("responses").alias("responses"))


def response_field_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return field_types(read_responses(spark, tables_dir))
