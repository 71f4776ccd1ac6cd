"""Expired recordings leave every table, and replies that only they explain leave the log."""

import datetime as dt
from hashlib import sha256

import pytest

from callscope.plans.retention import JUDGED, STAMPS, expire_recordings
from callscope.sources.tables import read_table, work_root
from tests.conftest import data_root


def plain_expiry(tables, limit):
    """The rows that stay, by going through all rows in turn."""
    seen = {}
    for name, stamp in STAMPS.items():
        for r in tables[name]:
            seen[r.path] = max(r[stamp], seen.get(r.path, r[stamp]))
    gone = {path for path, at in seen.items() if at < limit}
    about = {True: set(), False: set()}

    def note(kept, kind, subject):
        if subject is not None:
            about[kept].add((kind, sha256(subject if isinstance(subject, bytes) else subject.encode()).hexdigest()))

    for name in STAMPS:
        for r in tables[name]:
            kept = r.path not in gone
            if name == "audio_files":
                note(kept, "transcribe", bytes(r.content))
                continue
            note(kept, "text", r.transcription_text)
            if name != "transcripts" and r.transcription_text is not None:
                for task, column in JUDGED.items():
                    note(kept, task, f"{r.transcription_text}\n\n{r[column] or ''}")

    def stays(r):
        kind = r.task if r.task == "transcribe" or r.task in JUDGED else "text"
        key = (kind, r.request_sha256)
        return key not in about[False] or key in about[True]

    speech = [(stays(r), r.reply) for r in tables["reply_log"] if r.task == "transcribe"]
    for kept, reply in speech:
        note(kept, "text", reply)
    left = {name: len([r for r in tables[name] if r.path not in gone]) for name in (*STAMPS, "model_calls")}
    return left | {"reply_log": len([r for r in tables["reply_log"] if stays(r)])}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_expiry_matches_a_plain_version(spark, folder):
    root, out = f"{data_root()}/{folder}", work_root(spark, "kept")
    tables = {name: read_table(spark, root, name).collect() for name in (*STAMPS, "model_calls", "reply_log")}
    want = plain_expiry(tables, dt.datetime(2026, 4, 1))
    got = {r.table_name: r for r in expire_recordings(spark, root, out_root=out).collect()}
    assert {name: r.kept_rows for name, r in got.items()} == want
    assert all(r.deleted_rows == len(tables[name]) - r.kept_rows for name, r in got.items())
    assert got["reply_log"].deleted_rows > 0
    again = expire_recordings(spark, out)
    assert {r.deleted_rows for r in again.collect()} == {0}
    assert read_table(spark, out, "gold_audio_sentiment_analysis").filter("_ingested_date < '2026-01-01'").count() == 0
    with pytest.raises(ValueError):
        expire_recordings(spark, root, out_root=root)
