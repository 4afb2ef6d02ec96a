"""Backups that store each distinct content once."""

import gzip
import os
import shutil

import pytest

from lineforge.plans.backup import backed_up_files, backup_folder, backups, restore_backup

# Made-up files; contents repeat under other names.
FIRST = {"a.txt": b"one", "b/copy.txt": b"one", "b/_x": b"", ".keep": b"", "c.gz": gzip.compress(b"zipped", mtime=0)}
SECOND = {"a.txt": b"changed", "new.txt": b"one", "b/_x": b"three"}
THIRD = {"back.gz": FIRST["c.gz"], "a.txt": b"changed"}


def files_under(root):
    return {os.path.relpath(os.path.join(folder, name), root): open(os.path.join(folder, name), "rb").read()
            for folder, _, names in os.walk(root) for name in names if not name.endswith(".crc")}


def test_each_backup_can_be_restored(spark, tmp, make_file):
    store = f"{tmp}/store"
    for number, files in enumerate([FIRST, SECOND, THIRD], 1):
        for name, data in files.items():
            make_file(f"{tmp}/state-{number}", name, data)
        assert backup_folder(spark, f"{tmp}/state-{number}", store) == number
    assert len(files_under(f"{store}/contents")) == len({*FIRST.values(), *SECOND.values(), *THIRD.values()})
    for number, files in enumerate([FIRST, SECOND, THIRD], 1):
        restore_backup(spark, store, number, f"{tmp}/restored-{number}")
        assert files_under(f"{tmp}/restored-{number}") == files
    stored_in = {(r.backup, r.path): r.stored_in for r in backed_up_files(spark, store).collect()}
    assert stored_in[2, "/new.txt"] == 1 and stored_in[2, "/a.txt"] == 2 and stored_in[3, "/back.gz"] == 1 and stored_in[3, "/a.txt"] == 2


def test_unfinished_backups_do_not_count_and_damage_is_found(spark, tmp, make_file):
    make_file(f"{tmp}/in", "a.txt", b"one")
    backup_folder(spark, f"{tmp}/in", f"{tmp}/store")
    shutil.copytree(f"{tmp}/store/files/backup=1", f"{tmp}/store/files/backup=2", ignore=lambda _, names: [n for n in names if "_SUCCESS" in n])
    assert backups(spark, f"{tmp}/store") == [1]
    with pytest.raises(ValueError, match="no complete backup 2"):
        restore_backup(spark, f"{tmp}/store", 2, f"{tmp}/out")
    assert backup_folder(spark, f"{tmp}/in", f"{tmp}/store") == 2
    for name in files_under(f"{tmp}/store/contents"):
        make_file(f"{tmp}/store/contents", name, b"two")
    with pytest.raises(ValueError, match="damaged"):
        restore_backup(spark, f"{tmp}/store", 1, f"{tmp}/out")
