"""Roll back files that were loaded by mistake while preserving changes from other files.

An upsert does not retain overwritten values, so documents whose keys appear in the withdrawn files are
rebuilt from the collection's initial snapshot and the remaining files. No other document is modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, isnull
from pyspark.sql.types import StructType

from civicdesk import schemas
from civicdesk.jobs.daily import Targets, republish
from civicdesk.operators import intake, upsert
from civicdesk.operators.skew import prepare_join_keys, build_key_filter
from civicdesk.sources.documents import open_collection
from civicdesk.sources.scratch import materialize
from civicdesk.sources.uploads import upload_keys, withdrawn_files, without_withdrawn


def withdraw_uploads(
    file_ids: DataFrame,
    archive: DataFrame,
    initial_snapshot: DataFrame,
    targets: Targets,
    repairs: bool = False,
) -> DataFrame:
    """Roll back a completed run's outputs as if the files in ``file_ids`` had never been loaded.

    ``archive`` holds every upload loaded so far, and ``initial_snapshot`` the ``_id, doc`` rows before the first load.
    The files are recorded in ``withdrawn_files`` so that no later withdrawal, load or stream reapplies
    them. The operation is idempotent, so an interrupted withdrawal can be completed by rerunning it.

    Returns every previously stored key with its ``action`` (``removed``, ``reverted`` or ``kept``), its resulting
    ``doc``, and ``n_withdrawn``, the number of documents with that key in the withdrawn files.
    """
    spark = archive.sparkSession
    withdrawn_uploads = archive.transform(build_key_filter(file_ids.select("file_id")))
    collection = open_collection(spark, targets.collection)
    withdrawn_table = withdrawn_files(spark, targets.collection)
    file_keys = upload_keys(withdrawn_uploads)
    withdrawn_table.replace(
        upload_keys(withdrawn_table.read(or_empty=file_keys.schema))
        .union(file_keys)
        .distinct()
    )

    def parse_documents(uploads: DataFrame) -> DataFrame:
        return intake.select_documents(intake.read_json_array(uploads))

    counts = materialize(
        parse_documents(withdrawn_uploads)
        .groupBy("_id")
        .agg(count("*").alias("n_withdrawn"))
    )
    filter_affected = build_key_filter(counts.select("_id"))
    remaining_docs = materialize(
        filter_affected(parse_documents(without_withdrawn(archive, targets.collection)))
    )
    initial_docs = filter_affected(initial_snapshot.select("_id", "doc")).to(
        StructType.fromDDL(schemas.TRACKED_COLLECTION)
    )
    rebuilt = upsert.apply_patches(
        upsert.with_stored_versions(remaining_docs, initial_docs), overwrite=True
    ).drop("changed")
    stored = collection.lookup(counts, schemas.TRACKED_COLLECTION).selectExpr(
        "_id", "doc as old_doc"
    )
    affected = materialize(
        stored.join(counts.hint("merge"), "_id").join(
            rebuilt.hint("merge"), "_id", "left"
        )
    )

    collection.upsert(affected.select(*rebuilt.columns), remove_if=isnull("doc"))
    republish(spark, targets, repairs)
    action_expr = "case when doc is null then 'removed' when doc != old_doc then 'reverted' else 'kept' end as action"
    unaffected = collection.read().join(
        prepare_join_keys(counts.select("_id")), "_id", "left_anti"
    )
    return affected.selectExpr("_id", action_expr, "doc", "n_withdrawn").union(
        unaffected.selectExpr("_id", "'kept'", "doc", "0")
    )
