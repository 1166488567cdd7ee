"""One frozen configuration for every job.

The site's hosts, its sales-form pages, the locale list and the funnel limits are business
constants. They live here, in one place, and every operator takes them from a ``JourneyConfig``
so another site can be analysed by passing a different one.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class JourneyConfig:
    # Hosts of the marketing site, the product app and the documentation.
    site_host: str = "www.example.com"
    app_host: str = "dashboard.example.com"
    docs_host: str = "docs.example.com"
    # The sales form ("gate") and the page shown after it was submitted ("confirmation").
    gate: str = "/enterprise-plan"
    confirmation: str = "/thank-you-demo-call"
    # Site locales folded away as a leading path segment, in the site's own order.
    locales: tuple[str, ...] = ("es", "de", "ja", "it", "el", "nl", "sv", "da", "ar", "pt")
    # Pages dropped from every site journey (the session itself stays).
    dropped_pages: tuple[str, ...] = ("/careers", "/about-us")
    # Funnel depth, named pages per funnel, named pages in the site graph, named campaigns.
    max_step: int = 6
    funnel_top: int = 12
    graph_top: int = 60
    campaign_top: int = 8
    # Upper bound of one pageview's derived dwell, in seconds.
    dwell_cap: int = 1800
    # Lower-cased UTM mediums that mark an event as paid.
    paid_mediums: tuple[str, ...] = ("cpc", "ppc", "paid", "paid_social")
    # Account prefix of ad-campaign names, removed when labelling.
    campaign_prefix: str = "Kestrel | "
    # Free-mail domains that mark a product signup as not a business address.
    free_domains: tuple[str, ...] = (
        "mailbox.example", "freemail.example", "inbox.example", "postbox.example",
    )
    # Lead statuses that count as a booked meeting (trimmed, case-sensitive).
    booked_statuses: tuple[str, ...] = ("Meeting Scheduled", "Cancelled")
    # Ordered sequences are split into time ranges once one key holds more rows than this,
    # so that no single task has to sort or hold a whole session.
    rows_per_split: int = 2_000_000
    # Rows at which an identified-visitor export is assumed to have been truncated.
    export_row_cap: int = 10_000
    # Labels of the node types that appear in funnels and graphs.
    homepage_label: str = "homepage"
    site_tail_label: str = "(other site pages)"

    @property
    def gate_pages(self) -> tuple[str, str]:
        return (self.gate, self.confirmation)


DEFAULT = JourneyConfig()
