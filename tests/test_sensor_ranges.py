"""Sensor files read in ranges of bytes equal those read whole, and only wanted ones are opened."""

import datetime as dt
import os

import pytest
from aeromaint.sources import sensor_ranges as SR
from aeromaint.sources import workspace as W

HEADER = "date;value"
# Made-up files with every kind of line end.
CONTENTS = {
    "010315-AAA-BBB-1001-XY-AAA.csv": "\n".join([HEADER, *(f"2015-03-01 08:00:{i:02}.000;{i}" for i in range(60))]) + "\n",
    "020315-AAA-BBB-1002-XY-AAA.csv": HEADER + "\r\n2015-03-02 08:00:00.000;1\r\n\r\n",
    "020315-AAA-BBB-1003-XY-BBB.csv": HEADER + "\n\n\nlast line without end é",
    "030315-AAA-BBB-1004-XY-BBB.csv": "", "030315-AAA-BBB-1005-XY-CCC.csv": "\n",
    "040315-AAA-BBB-1006-XY-CCC.csv": HEADER + "\n" + "x" * 500 + "\nafter;1\r", "notes.txt": "no sensor file",
}


@pytest.fixture
def folder(scratch_dir):
    for name, text in CONTENTS.items():
        with open(os.path.join(scratch_dir, name), "w", newline="") as file:
            file.write(text)
    return scratch_dir


def test_only_wanted_files_are_opened(spark, folder, monkeypatch):
    opened = []
    file_system = W.file_system

    class Counted:
        def __init__(self, store):
            self.get_file_info, self.store = store.get_file_info, store

        def open_input_file(self, path):
            opened.append(os.path.basename(path))
            return self.store.open_input_file(path)

    monkeypatch.setattr(W, "file_system", lambda path: (Counted(file_system(path)[0]), file_system(path)[1]))
    reader = SR.RangeReader({"path": folder, "wanted": '{"aircraft": ["XY-AAA"], "days": ["020315", "030315"]}'})
    rows = sum(batch.num_rows for part in reader.partitions() for batch in reader.read(part))
    assert opened == ["020315-AAA-BBB-1002-XY-AAA.csv"] and rows == 3


def test_wanted_files_of_a_read(spark, folder):
    days = [dt.date(2015, 3, 2), dt.date(2015, 3, 3)]
    some = SR.read_sensor_ranges(spark, folder, ["XY-AAA", "XY-BBB"], days, range_bytes=20)
    names = [name for name in CONTENTS if name[:6] in ("020315", "030315") and name[20:26] in ("XY-AAA", "XY-BBB")]
    assert sorted(r[0] for r in some.select("file_name").distinct().collect()) == sorted(n for n in names if CONTENTS[n])
    assert some.where("line_no = 0").count() == len(names) - 1 == 2
    assert some.count() == 3 + 4
    assert SR.read_sensor_ranges(spark, folder, []).count() == 0
