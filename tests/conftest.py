import os
from pathlib import Path

import pytest

from brokerpulse.session import build_session
from brokerpulse.sources.paths import OwnedFolder
from brokerpulse.sources.scratch import SHARED_FOLDER_SETTING
from tests.roughen import write_dirty_copy

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def rough(small, tmp_path_factory) -> str:
    """A copy of the small dataset with many more nulls, duplicates, ties and hot keys."""
    return write_dirty_copy(small, tmp_path_factory.mktemp("rough"))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


class ScratchFolderTracker:
    """Tracks the scratch folders this process creates; other processes may share their parent."""

    def __init__(self):
        self.sizes: list[int] = []
        self._made: list[OwnedFolder] = []

    def held(self) -> list[str]:
        """Return the sorted purpose labels of the tracked folders that still exist."""
        return sorted(
            folder.name.split("-")[1] for folder in self._made if folder.exists()
        )

    def note(self, folder: OwnedFolder) -> None:
        """Track a new folder and append the number of existing folders to ``sizes``."""
        self._made.append(folder)
        self.sizes.append(len(self.held()))


@pytest.fixture
def scratch(monkeypatch) -> ScratchFolderTracker:
    tracker = ScratchFolderTracker()
    make_temporary = OwnedFolder.make_temporary

    def make_and_track(folder: OwnedFolder) -> None:
        make_temporary(folder)
        tracker.note(folder)

    monkeypatch.setattr(OwnedFolder, "make_temporary", make_and_track)
    return tracker
