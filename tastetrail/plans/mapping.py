"""Jobs that maintain the stored keyword-to-genre mapping."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetrail.classification.call_log import CallLog
from tastetrail.classification.models import Model, require_model
from tastetrail.domain import BATCH_SIZE
from tastetrail.functions.columns import named_exprs
from tastetrail.operators.keywords import vocabulary
from tastetrail.operators.responses import (
    merge_mapping,
    questions,
    validate_response_items,
)
from tastetrail.storage.parquet import overwrite
from tastetrail.storage.scratch import materialize
from tastetrail.storage.versioned import VersionedTable


def classify_vocabulary(
    log: DataFrame, model: Model, folder: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Classify all searched keywords in descending frequency order and write the mapping.

    The raw ``calls`` and the ``mapping`` are written under ``folder``. In the mapping, ``batch_id``
    is the latest call that included the keyword, and ``genre`` is null if that call abstained or
    failed. Reruns only send keywords that have no cached response from this model.
    """
    require_model(model)
    keywords = materialize(vocabulary(log))
    call_log = CallLog(log.sparkSession, f"{folder}/calls")
    call_log.classify(keywords, [F.desc("searches"), "keyword"], model, batch_size)
    latest_responses = (
        questions(call_log.read(model))
        .groupBy("keyword")
        .agg(
            *named_exprs(
                batch_id="max(batch_id)", genre="nullif(max_by(genre, batch_id), '')"
            )
        )
    )
    return overwrite(
        keywords.join(latest_responses, "keyword", "left"), f"{folder}/mapping"
    )


class MappingStore:
    """A versioned keyword mapping that only accepts responses that pass strict validation.

    Each merge commits a new version atomically, so readers never see a partial update.
    Rejected items are written to ``quarantine`` with the rejection reason.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.mapping = VersionedTable(spark, f"{folder}/mapping")
        self.quarantine = VersionedTable(
            spark, f"{folder}/quarantine", key=["batch_id", "pos"]
        )

    def start_from(self, labels: DataFrame) -> None:
        """Replace the stored mapping with the given ``(keyword, genre)`` rows."""
        self.mapping.replace(labels.select("keyword", "genre"))

    def merge(self, model_calls: DataFrame) -> DataFrame:
        """Upsert valid model responses and return the mapping with each row's change status."""
        response_items = materialize(validate_response_items(model_calls))
        self.quarantine.add(response_items.filter("reason IS NOT NULL"))
        self.mapping.replace(
            merge_mapping(self.mapping.read(), response_items.filter("reason IS NULL"))
        )
        return self.mapping.read()
