"""Column expressions that turn free-text CRM labels into reporting categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelspark.functions.parsing import strip_space

# Lead-source aliases: cleaned (trimmed, lower-cased) text -> standard source.
# Any text not listed here is its own standard source.
LEAD_SOURCE_ALIASES = {
    "linkedin outreach": "linkedin",
    "linkedin": "linkedin",
    "linkedin ads": "paid linkedin",
    "google ads": "paid google",
    "google": "paid google",
    "website inquiry": "website",
    "website": "website",
    "past attendee": "past attendee",
    "referral": "referral",
    "event": "event",
    "conference": "event",
}

# Ticket categories: the first keyword found in the ticket type, ignoring case, wins.
TICKET_CATEGORY_RULES = (("delegate", "Delegate"), ("sponsor", "Sponsor"), ("speaker", "Speaker"))
DEFAULT_TICKET_CATEGORY = "Other"

# Canonical funnel stages in funnel order.
FUNNEL_STAGES = ("Lead", "Contacted", "Qualified", "Negotiation", "Closed Won", "Closed Lost")

# Stage texts that mean a fresh lead (compared to the whole lower-cased stage).
LEAD_STAGE_TEXTS = ("lead", "new lead", "inbound lead")

# Text that a missing label is reported as.
MISSING_LABEL = "nan"


def clean_label(c: Column | str, lower: bool = False) -> Column:
    """Trim a label; a missing one becomes the text ``nan``. Optionally lower-case it."""
    c = F.col(c) if isinstance(c, str) else c
    text = strip_space(F.coalesce(c, F.lit(MISSING_LABEL)))
    return F.lower(text) if lower else text


def standard_lead_source(cleaned: Column, aliases: dict[str, str] | None = None) -> Column:
    """Exact alias lookup of a cleaned lead source; unknown sources map to themselves."""
    aliases = LEAD_SOURCE_ALIASES if aliases is None else aliases
    lookup = F.create_map(*[F.lit(x) for item in aliases.items() for x in item])
    return F.coalesce(F.try_element_at(lookup, cleaned), cleaned)


def ticket_category(ticket_type: Column,
                    rules: tuple[tuple[str, str], ...] = TICKET_CATEGORY_RULES,
                    default: str = DEFAULT_TICKET_CATEGORY) -> Column:
    """First keyword hit, ignoring case; NULL or no hit gives the default."""
    lowered = F.lower(ticket_type)
    result = None
    for keyword, label in rules:
        test = lowered.contains(keyword)
        result = F.when(test, label) if result is None else result.when(test, label)
    return result.otherwise(default)


# Inserted after every non-letter so that ``initcap``, which starts a word only
# after a space, starts one there too; removed again afterwards.
_WORD_BREAK = "\u0000 "


def title_case(c: Column) -> Column:
    """Upper-case every letter that starts the text or follows a non-letter.

    All other letters become lower case, so ``follow-up`` gives ``Follow-Up`` and
    ``2nd call`` gives ``2Nd Call``. Spark's ``initcap`` only starts words after a
    space, so a break marker plus a space is inserted after each non-letter,
    ``initcap`` runs, and the markers are removed. Every step is a codegen-able
    string function (no lambda), so the expression stays in whole-stage codegen.
    """
    marked = F.regexp_replace(c, r"(\P{L})", "$1" + _WORD_BREAK)
    return F.replace(F.initcap(marked), F.lit(_WORD_BREAK), F.lit(""))


def normalize_stage(stage: Column) -> Column:
    """Map a cleaned deal stage to a canonical funnel stage by ordered rules.

    Tested on the lower-cased text: contains 'closed won', contains 'closed
    lost', is a lead text, contains 'contact', 'qualif' or 'negoti'; anything
    else is title-cased.
    """
    s = F.lower(stage)
    return (
        F.when(s.contains("closed won"), "Closed Won")
        .when(s.contains("closed lost"), "Closed Lost")
        .when(s.isin(*LEAD_STAGE_TEXTS), "Lead")
        .when(s.contains("contact"), "Contacted")
        .when(s.contains("qualif"), "Qualified")
        .when(s.contains("negoti"), "Negotiation")
        .otherwise(title_case(s))
    )


def stage_contains(stage: Column, term: str) -> Column:
    """Case-insensitive substring test on a cleaned deal stage (never NULL)."""
    return F.coalesce(F.lower(stage).contains(term), F.lit(False))


def is_closed(stage: Column) -> Column:
    """A deal counts as closed when its stage mentions 'closed' in any case."""
    return stage_contains(stage, "closed")


def is_won(stage: Column) -> Column:
    """The broad win test: the stage mentions 'closed won' in any case."""
    return stage_contains(stage, "closed won")


def is_lost(stage: Column) -> Column:
    """The broad loss test: the stage mentions 'closed lost' in any case."""
    return stage_contains(stage, "closed lost")


def is_exact_won(stage: Column) -> Column:
    """The strict win test of lead-source statistics: exactly 'Closed Won'."""
    return F.coalesce(stage == F.lit("Closed Won"), F.lit(False))


def is_exact_lost(stage: Column) -> Column:
    """The strict loss test of lead-source statistics: exactly 'Closed Lost'."""
    return F.coalesce(stage == F.lit("Closed Lost"), F.lit(False))
