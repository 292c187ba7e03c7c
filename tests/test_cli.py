"""Job names on the command line resolve to job functions."""

import pytest

from obslake.cli import resolve
from obslake.plans import layers, reports


def test_resolve_finds_jobs():
    assert resolve("layers.build_gold") is layers.build_gold
    assert resolve("reports.wettest_places") is reports.wettest_places


@pytest.mark.parametrize("name", ["build_gold", "layers.no_such_job", "nosuchmodule.x"])
def test_resolve_rejects_unknown_names(name):
    with pytest.raises(SystemExit):
        resolve(name)
