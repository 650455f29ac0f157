"""The dated events of an application's file: filings, rejections, allowances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from patentlens.functions.dates import parse_feed_date
from patentlens.functions.jsontext import json_array_elements

REJECTION_CODES = ["CTNF", "CTFR"]  # non-final and final rejection
ALLOWANCE_CODE = "NOA"


_EVENTS = "eventDataBag array<struct<eventCode string, eventDate string>>, _corrupt_record string"


def dated_events(doc: Column) -> Column:
    """array<struct<code, day>> of the events that carry a valid date."""
    read = F.from_json(doc, _EVENTS, {"columnNameOfCorruptRecord": "_corrupt_record"})
    # Event by event only where one of them has another type.
    bag = json_array_elements(F.from_json(doc, "eventDataBag string")["eventDataBag"])
    singly = F.transform(bag, lambda e: F.from_json(e, "eventCode string, eventDate string"))
    # Wrapped in an array, so that the text is parsed once for both fields.
    events = F.flatten(F.transform(F.array(read), lambda r: F.when(r["_corrupt_record"].isNull(), r["eventDataBag"]).otherwise(singly)))
    return F.filter(F.transform(events, lambda e: F.struct(e["eventCode"].alias("code"), parse_feed_date(e["eventDate"]).alias("day"))),
                    lambda e: e["day"].isNotNull())


def latest_event(doc: Column) -> Column:
    return F.array_max(F.transform(dated_events(doc), lambda e: e["day"]))
