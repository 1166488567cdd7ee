"""Column expressions that clean and classify page paths.

All are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pathlens.config import DEFAULT, JourneyConfig

# Content groups by path prefix, first match wins (exact core pages are checked before these).
BLOG_PREFIXES = ("/blog", "/glossary")
LANDING_PREFIXES = (
    "/features", "/industry", "/use-cases", "/comparisons", "/integrations", "/partner",
    "/app-partner", "/case-study", "/solutions", "/ai-",
)
CAREERS_PREFIXES = ("/careers",)
# Display label of each content group.
GROUP_LABELS = {
    "core": "(other site pages)",
    "blog": "(blog & content)",
    "landing": "(landing pages)",
    "careers": "(careers)",
    "other": "(other site pages)",
}
# Tail sections of the site funnels, by path prefix, first match wins; else "(other pages)".
SECTIONS = (
    (("/blog", "/glossary"), "(other blog)"),
    (("/comparisons/",), "(other comparisons)"),
    (("/industry/",), "(other industry)"),
    (("/use-cases/",), "(other use cases)"),
    (("/features/",), "(other features)"),
    (("/integrations",), "(other integrations)"),
    (("/partner", "/app-partner"), "(other partners)"),
    (("/customers", "/case-study"), "(other customers)"),
    (("/solutions/", "/ai-"), "(other solutions)"),
)
SECTION_DEFAULT = "(other pages)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _starts_any(c: Column, prefixes: tuple[str, ...]) -> Column:
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | c.startswith(p)
    return cond


def canonical_path(path: Column | str, cfg: JourneyConfig = DEFAULT) -> Column:
    """Fold one leading site-locale segment to ``/``, drop one trailing ``/``; empty is ``/``.

    ``/es/pricing/`` gives ``/pricing``, ``/ar`` gives ``/``, ``/es/de/x`` gives ``/de/x``;
    ``/fr/x`` and ``/espanol`` are unchanged. Matching is case-sensitive.
    """
    p = _col(path)
    folded = F.regexp_replace(p, r"^/(" + "|".join(cfg.locales) + r")(/|\z)", "/")
    no_slash = F.when(
        (folded != F.lit("/")) & folded.endswith("/"),
        folded.substr(F.lit(1), F.length(folded) - 1),
    ).otherwise(folded)
    return F.when(no_slash == F.lit(""), F.lit("/")).otherwise(no_slash)


def content_group(path: Column | str, cfg: JourneyConfig = DEFAULT) -> Column:
    """core, blog, landing, careers or other (first match wins, case-sensitive)."""
    p = _col(path)
    return (
        F.when(p.isin("/", "/pricing", cfg.gate, cfg.confirmation), F.lit("core"))
        .when(_starts_any(p, BLOG_PREFIXES), F.lit("blog"))
        .when(_starts_any(p, LANDING_PREFIXES), F.lit("landing"))
        .when(_starts_any(p, CAREERS_PREFIXES), F.lit("careers"))
        .otherwise(F.lit("other"))
    )


def group_label(group: Column | str) -> Column:
    """Display label of a content group."""
    g = _col(group)
    expr = None
    for k, v in GROUP_LABELS.items():
        expr = F.when(g == k, F.lit(v)) if expr is None else expr.when(g == k, F.lit(v))
    return expr


def section(path: Column | str) -> Column:
    """Tail section label of a path, used for pages outside a funnel's named top pages."""
    p = _col(path)
    expr = None
    for prefixes, label in SECTIONS:
        cond = _starts_any(p, prefixes)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(SECTION_DEFAULT))


def property_of(page: Column | str, cfg: JourneyConfig = DEFAULT) -> Column:
    """``dashboard`` for app pages, ``docs`` for documentation pages, else ``www``."""
    p = _col(page)
    app_prefix = cfg.app_host.split(".")[0] + "."
    docs_prefix = cfg.docs_host.split(".")[0] + "."
    return (
        F.when(p.startswith(app_prefix), F.lit("dashboard"))
        .when(p.startswith(docs_prefix), F.lit("docs"))
        .otherwise(F.lit("www"))
    )


def mask_agent_ids(page: Column | str, cfg: JourneyConfig = DEFAULT) -> Column:
    """Replace a raw agent id in an app URL that is exactly ``<app>/agents/agent_<lower hex>``."""
    p = _col(page)
    host = cfg.app_host.replace(".", r"\.")
    return F.regexp_replace(p, "^(" + host + r"/agents/)agent_[0-9a-f]+\z", "$1:agent")


def display_label(page: Column | str, cfg: JourneyConfig = DEFAULT) -> Column:
    """Short label of a page for charts: ``/`` is ``homepage``; app pages read ``app/<path>``."""
    p = _col(page)
    return (
        F.when(p == "/", F.lit(cfg.homepage_label))
        .when(p.startswith(cfg.app_host.split(".")[0] + "."), F.regexp_replace(p, "^[^/]*", "app"))
        .otherwise(p)
    )
