"""Column expressions for page titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    lit,
    split,
    substr,
    substring_index,
    when,
)

# Title prefixes that identify non-article pages.
NAMESPACES = ("Talk", "User", "User_talk", "Category", "Template", "File")
ARTICLE = "Article"
TALK_PREFIX = "Talk:"


def namespace(title: Column) -> Column:
    """Return the title's namespace prefix, or ``Article`` if it has no known prefix."""
    prefix = substring_index(title, ":", 1)
    return when(title.contains(":") & prefix.isin(*NAMESPACES), prefix).otherwise(
        ARTICLE
    )


def is_talk_page(title: Column) -> Column:
    """Check whether the title belongs to an article's talk page."""
    return title.startswith(TALK_PREFIX)


def subject_title(talk_title: Column) -> Column:
    """Return the title of the page that a talk page discusses."""
    return substr(talk_title, lit(len(TALK_PREFIX) + 1))


def split_title_words(title: Column) -> Column:
    """Split a title on underscores, colons and spaces, dropping empty tokens."""
    return array_remove(split(title, "[_: ]"), "")
