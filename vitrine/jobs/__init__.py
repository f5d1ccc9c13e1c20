"""One callable per job, each taking ``(spark, data_dir)`` and returning a DataFrame."""

from __future__ import annotations

from vitrine.jobs import quality, reports, sales, star, streaming, subset

_MODULES = (sales, reports, quality, subset, star, streaming)

# Job name -> function of (spark, data_dir); every public function of the job modules.
JOBS = {
    name: getattr(module, name)
    for module in _MODULES
    for name in dir(module)
    if not name.startswith("_")
    and callable(getattr(module, name))
    and getattr(getattr(module, name), "__module__", None) == module.__name__
}
