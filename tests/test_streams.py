"""Streaming jobs reach the batch result whatever the batches, and resume without losing or repeating rows."""

from __future__ import annotations

import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyforge.jobs import (
    installs,
    logins,
    mail,
    get_reference_sql,
    quote_storage,
    recalls,
    ships,
)
from tallyforge.sources.folders import Folder
from tallyforge.sources.stored import StoredTables, keep_all
from tallyforge.sources.tables import table_path
from tallyforge.streaming.arrivals import Pace
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    assert_same_rows,
    data_dir,
    collect_rows,
    run_sql,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)

STREAMS = {
    "prices": quote_storage.stream_daily_volume,
    "logins": logins.stream_days_since_event,
    "installs": installs.stream_rating_frequencies,
    "recalls": recalls.stream_recall_upsert,
    "ship_tracks": ships.stream_ship_last_position,
}


def shuffled_parts(folder, name, n_parts):
    table = pq.read_table(table_path(folder, name))
    order = random.Random(0).sample(range(table.num_rows), table.num_rows)
    return [table.take(order[part::n_parts]) for part in range(n_parts)]


def delete_last_commit(output):
    """Leave the checkpoint as a stop between storing a batch and recording it would."""
    commits = output / "_checkpoint" / "commits"
    last = max(int(path.name) for path in commits.glob("[0-9]*"))
    for path in (commits / str(last), commits / f".{last}.crc"):
        path.unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMS)
def test_a_stream_resumes_after_failures_on_either_side_of_a_commit(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    job = STREAMS[name]
    arrivals = tmp_path / "in"
    output = tmp_path / "out"
    parts = shuffled_parts(odd_dir, name, 5)

    def run():
        return job(spark, str(arrivals), str(output), ONE_FILE_PER_BATCH)

    def fail(*_):
        raise OSError("storage is down")

    add_parquet_file(arrivals, name, parts[0])
    add_parquet_file(arrivals, name, parts[1])
    assert_matches_sql(run(), get_reference_sql(job.__name__), str(arrivals))

    delete_last_commit(output)
    for part in parts[2:]:
        add_parquet_file(arrivals, name, part)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage is down"
    ):
        patch.setattr(Folder, "create_text", fail)
        run()

    assert_matches_sql(run(), get_reference_sql(job.__name__), odd_dir)
    if name == "recalls":
        quarantine = StoredTables(spark, str(output), {"quarantine": keep_all}).read(
            "quarantine"
        )
        incomplete = "SELECT * FROM recalls WHERE recall_number || postal_code || city || country || address_1 IS NULL"
        assert_matches_sql(quarantine, incomplete, odd_dir)


def test_tables_restored_without_their_own_checkpoint_are_refused(
    spark, odd_dir, tmp_path
):
    def run(output):
        return quote_storage.stream_daily_volume(
            spark, str(tmp_path), str(tmp_path / output), ONE_FILE_PER_BATCH
        )

    def restore(output, tables_of, checkpoint_of):
        if tables_of:
            shutil.copytree(
                tmp_path / tables_of,
                tmp_path / output,
                ignore=shutil.ignore_patterns("_checkpoint"),
            )
        if checkpoint_of:
            shutil.copytree(
                tmp_path / checkpoint_of / "_checkpoint",
                tmp_path / output / "_checkpoint",
            )
        return output

    first, second = shuffled_parts(odd_dir, "prices", 2)
    add_parquet_file(tmp_path, "prices", first)
    run("one")
    run("other")
    add_parquet_file(tmp_path, "prices", second)

    for number, sources in enumerate([("one", None), ("one", "other"), (None, "one")]):
        with pytest.raises(RuntimeError, match="does not belong"):
            run(restore(f"mixed-{number}", *sources))
    assert_matches_sql(
        run(restore("whole", "one", "one")),
        get_reference_sql("stream_daily_volume"),
        odd_dir,
    )


@pytest.mark.parametrize(
    ("name", "job"), [*STREAMS.items(), ("emails", mail.stream_spam_scoring)]
)
def test_a_stream_without_files_gives_an_empty_table(spark, tmp_path, name, job):
    (tmp_path / f"{name}.parquet").mkdir()

    assert job(spark, str(tmp_path), str(tmp_path / "out")).isEmpty()


def test_a_stream_with_an_interval_takes_files_until_it_is_stopped(
    spark, odd_dir, tmp_path
):
    first, second = shuffled_parts(odd_dir, "logins", 2)
    output = str(tmp_path / "out")

    def wait_for_batch(number):
        deadline = time.monotonic() + 60
        while StoredTables(spark, output, {}).progress.last_batch < number:
            assert time.monotonic() < deadline
            time.sleep(0.1)

    add_parquet_file(tmp_path, "logins", first)
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            logins.stream_days_since_event,
            spark,
            str(tmp_path),
            output,
            Pace("100 milliseconds"),
        )
        try:
            wait_for_batch(0)
            add_parquet_file(tmp_path, "logins", second)
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()

    assert_matches_sql(
        running.result(), get_reference_sql("stream_days_since_event"), odd_dir
    )


def test_each_email_is_scored_once_and_always_by_the_first_model(spark, tmp_path):
    sample = data_dir("sf0.01")
    emails = pq.read_table(table_path(sample, "emails"))
    output = tmp_path / "out"

    def scores():
        return collect_rows(
            mail.stream_spam_scoring(
                spark, str(tmp_path), str(output), ONE_FILE_PER_BATCH
            )
        )

    add_parquet_file(tmp_path, "emails", emails)
    first = scores()
    # The same bodies arrive again, all filed as spam. A new model would score them differently.
    later = [
        {**email, "email_id": -email["email_id"], "folder": "spam"}
        for email in emails.to_pylist()
    ]
    add_parquet_file(tmp_path, "emails", later)
    delete_last_commit(output)

    assert_same_rows(
        scores(), first + [(-email_id, *score) for email_id, *score in first]
    )
    _, facts = run_sql("SELECT email_id, body IS NULL, folder FROM emails", sample)
    by_id = {email_id: score for email_id, *score in first}
    assert len(first) == len(facts)
    assert all(
        (by_id[email_id] == [None, None]) == is_bare for email_id, is_bare, _ in facts
    )
    hits = [
        by_id[email_id][1] == (folder == "spam")
        for email_id, is_bare, folder in facts
        if folder and not is_bare
    ]
    assert sum(hits) / len(hits) >= 0.88
