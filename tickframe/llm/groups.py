"""Large and small groups side by side in one task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd


def whole_groups(batches: Iterable[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """The rows of a task, sorted by ``key``, in frames that hold whole groups.

    A frame has as many groups as an Arrow batch brings, so that many small
    groups are worked on together; only the last group waits for more rows.
    """
    waiting: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[key].to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if last or (waiting and waiting[-1][key].iat[-1] != keys[0]):
            done = [*waiting, batch.iloc[:last]]
            waiting = []
            yield pd.concat(done, ignore_index=True)
        waiting.append(batch.iloc[last:])
    if waiting:
        yield pd.concat(waiting, ignore_index=True)
