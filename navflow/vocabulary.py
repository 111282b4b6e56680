"""Data model constants and site configuration."""

from dataclasses import dataclass

MAIN_NAMESPACE = 0
FRONT_PAGE = "Front_Page"

# A pair is published only if it has strictly more requests than this.
DEFAULT_MIN_COUNT = 10

# The five traffic source labels.
FROM_EMPTY = "other-empty"
FROM_INTERNAL = "other-internal"
FROM_EXTERNAL = "other-external"
FROM_SEARCH = "other-search"
FROM_OTHER = "other-other"

# Negative sentinel page IDs for the traffic sources.
SOURCE_IDS = {
    FROM_EMPTY: -1,
    FROM_INTERNAL: -2,
    FROM_EXTERNAL: -3,
    FROM_SEARCH: -4,
    FROM_OTHER: -5,
}

# The report column name for each traffic source.
SOURCE_COLUMNS = {
    FROM_EMPTY: "from_empty",
    FROM_INTERNAL: "from_internal",
    FROM_EXTERNAL: "from_external",
    FROM_SEARCH: "from_search",
    FROM_OTHER: "from_other",
}

# The traffic source for each referrer class in the request log.
SOURCE_BY_REFERER_CLASS = {
    "internal": FROM_INTERNAL,
    "external": FROM_EXTERNAL,
    "external (search engine)": FROM_SEARCH,
}

# The transition types: via a link, between unlinked articles, and from a traffic source.
LINK = "link"
OTHER = "other"
EXTERNAL = "external"
TYPES = (LINK, OTHER, EXTERNAL)


@dataclass(frozen=True)
class Site:
    """Configuration that identifies an encyclopedia in the request log.

    Attributes:
        family: The log's ``normalized_host.project_class`` for the site.
        domain: Editions are served from ``<lang>.<domain>`` and ``<lang>.m.<domain>``.
        article_path: The URL path prefix before a page title.
    """

    family: str = "encyclopedia"
    domain: str = "encyclopedia.example"
    article_path: str = "/wiki/"

    @property
    def host_endings(self) -> tuple[str, str]:
        """The desktop and mobile hostname suffixes that follow the edition code."""
        return f".{self.domain}", f".m.{self.domain}"


DEFAULT_SITE = Site()
