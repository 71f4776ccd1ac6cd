"""Landing-listing checks on hand-made rows covering every rejection reason."""

import datetime as dt

from callscope.operators import ingest
from callscope.schemas import AUDIO_FILES

T0 = dt.datetime(2026, 1, 1, 12, 0)


def _file(path, length=10, mod_days=0, arrived_hours=0):
    # Listing rows made up for the test.
    return (path, T0 - dt.timedelta(days=mod_days), length, b"x" * length,
            T0 + dt.timedelta(hours=arrived_hours))


def test_first_reason_wins(spark):
    rows = [_file("/q/_hidden.wav"), _file("/q/.dot.mp3"), _file("/q/notes.txt"), _file("/q/noext"),
            _file("/q/x.wav.part"), _file("/q/LOUD.WAV"), _file("/q/empty.wav", length=0),
            _file("/q/_empty.txt", length=0), _file("/q/ok.flac"), _file("/q/ok.flac"),
            _file("/q/re.wav", mod_days=1), _file("/q/re.wav", mod_days=0, arrived_hours=5)]
    df = spark.createDataFrame(rows, AUDIO_FILES)
    got = {r.path + "@" + r.modificationTime.isoformat(): r.reason
           for r in ingest.rejected_audio_files(df).collect()}
    by_path = {}
    for key, reason in got.items():
        by_path.setdefault(key.split("@")[0], []).append(reason)
    assert by_path == {
        "/q/_hidden.wav": ["hidden_name"], "/q/.dot.mp3": ["hidden_name"],
        "/q/notes.txt": ["unsupported_extension"], "/q/noext": ["unsupported_extension"],
        "/q/x.wav.part": ["unsupported_extension"], "/q/LOUD.WAV": ["extension_case"],
        "/q/empty.wav": ["empty_file"], "/q/_empty.txt": ["hidden_name"], "/q/re.wav": ["rewrite"]}


def test_bronze_takes_the_first_landing(spark):
    rows = [_file("/q/re.wav", length=3, mod_days=1), _file("/q/re.wav", length=7, arrived_hours=5),
            _file("/q/dup.mp3"), _file("/q/dup.mp3"), _file("/q/LOUD.WAV"), _file("/q/empty.wav", length=0)]
    df = spark.createDataFrame(rows, AUDIO_FILES)
    got = {r.path: r.file_size_bytes for r in ingest.backfill_bronze(df).collect()}
    assert got == {"/q/re.wav": 3, "/q/dup.mp3": 10, "/q/empty.wav": 0}
    loose = {r.path for r in ingest.backfill_bronze(df, case_insensitive=True).collect()}
    assert "/q/LOUD.WAV" in loose
    late = ingest.late_arriving_files(spark.createDataFrame([_file("/q/old.wav", mod_days=30)], AUDIO_FILES))
    assert late.first().lag_seconds == 30 * 86400
    versions = ingest.overwritten_recordings(df).collect()
    assert [(r.path, r.versions) for r in versions] == [("/q/re.wav", 2)]
