"""Registry of all predefined queries, keyed by name."""

from inspect import getmembers, isfunction

from commitlake.queries import (
    activity,
    features,
    graphs,
    ingestion,
    logs,
    models,
    quality,
    runs,
    streams,
    warehouse,
)

QUERIES = {
    name: function
    for module in (
        ingestion,
        warehouse,
        activity,
        quality,
        graphs,
        features,
        models,
        runs,
        logs,
        streams,
    )
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
