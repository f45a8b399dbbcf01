"""Entry points: each takes (spark, folder of raw tables) and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable


def catalog() -> dict[str, Callable]:
    """Every job of (spark, folder) by name, for the command line."""
    from blotter.jobs import combined, force, shootings, stops, streams

    jobs: dict[str, Callable] = {}
    for module in (force, shootings, stops, combined, streams):
        for name in dir(module):
            fn = getattr(module, name)
            if (
                callable(fn)
                and not name.startswith("_")
                and getattr(fn, "__module__", "") == module.__name__
                and name not in _HELPERS
            ):
                jobs[name] = fn
    return jobs


# Module-level functions that are building blocks of the jobs, not jobs themselves.
_HELPERS = {
    "clean", "current", "lexicon", "merged_pairs", "merged_table", "model_path",
    "shootings_csv_load", "stops_stream_windowed_watermark",
}
