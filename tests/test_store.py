"""The analysis store: complete or absent, the same after a stop, and read by later jobs."""

import brute
import pytest
from folders import data_dir

from trajframe.plans import jobs, store


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_load_goes_on_after_a_stop(spark, tmp_path, monkeypatch):
    folder, root = data_dir("odd"), str(tmp_path / "store")
    write = store.TableStore.write

    def stopping(self, name, table, partition_by=None):
        if name == "atom_frames":
            table.limit(5).write.parquet(f"{self.root}/{name}.unfinished")
            raise KeyboardInterrupt
        return write(self, name, table, partition_by)

    monkeypatch.setattr(store.TableStore, "write", stopping)
    with pytest.raises(KeyboardInterrupt):
        jobs.load_analysis_store(spark, folder, root)
    with pytest.raises(Exception):
        jobs.build_topology(spark, root).count()
    monkeypatch.undo()
    aside = rows(jobs.load_analysis_store(spark, folder, root))
    assert aside == rows(jobs.load_analysis_store(spark, folder, root))
    with pytest.raises(FileExistsError):
        jobs.load_analysis_store(spark, data_dir("sf0.001"), root)

    expected = [("system", s, None, None, reason) for s, (valid, reason, *_) in brute.validation(folder).items() if not valid]
    frames, reasons = brute.numbered_frames(folder), brute.frame_reasons(folder)
    expected += [("frame", run, frames[run, f]["file_name"], frames[run, f]["frame_in_file"], reason) for (run, f), reason in reasons.items() if reason]
    assert [a for a in aside if a[0] != "request"] == sorted(expected, key=repr)
    rejected = {r.request_id: r.reason for r in jobs.request_validation(spark, folder).collect() if r.reason}
    assert {a[1]: a[4] for a in aside if a[0] == "request"} == rejected

    atom_frames = rows(jobs.build_atom_frames(spark, root))
    assert atom_frames == sorted(brute.atom_frames(folder), key=repr)
    assert rows(jobs.ingest_trajectory(spark, root)) == sorted(((r[0], r[1], r[2], *r[6:]) for r in atom_frames), key=repr)
    for job in (jobs.build_topology, jobs.mask_by_residue_atom, jobs.distance_requests):
        assert rows(job(spark, root)) == rows(job(spark, folder))
