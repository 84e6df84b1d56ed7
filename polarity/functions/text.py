"""Text cleaning and tokenizing as Spark SQL expressions.

Every step is a built-in expression (``regexp_replace``, ``lower``,
``regexp_extract_all``, ``filter``), so it runs inside the JVM and can be saved
in a ``SQLTransformer`` stage.  Each step exists twice, with one source of truth:
``*_sql`` builds SQL text around a SQL argument, and the Column function wraps
that text with ``F.expr``.

The steps apply in this order, and the order changes the result:

1. mentions and hashtags: ``@`` or ``#`` and the ASCII word after it become one space;
2. links: lower-case ``http`` and the non-blank run after it become one space;
3. markup: on each line, everything from the first ``<`` to the last ``>`` becomes
   one space (greedy, so text between two tags is lost);
4. repeats: runs of three or more equal ASCII word characters shrink to two;
5. tokens: the lower-cased text split into runs of ASCII word characters;
6. stop words: Spark ML's English list, except the negations kept below.

Java regular expressions treat ``\\w`` as ``[A-Za-z0-9_]`` and ``\\s`` as
``[ \\t\\n\\x0B\\f\\r]``, and ``.`` stops at any line terminator, which gives the
ASCII tokens and the per-line markup rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns of the cleaning steps, in the order they apply.
MENTION_OR_HASHTAG = r"[#@]\w+"
LINK = r"http\S+"
MARKUP = r"<.*>"
REPEAT_RUN = r"(\w)\1{2,}"
TOKEN = r"\w+"

# White space around a message: control characters and the space.
OUTER_BLANKS = r"^[\x00-\x20]+|[\x00-\x20]+\z"

# Spark ML's default English stop-word list, as loadDefaultStopWords("english")
# returns it (181 words, in its order).
SPARK_ENGLISH_STOP_WORDS = """
i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she
her hers herself it its itself they them their theirs themselves what which who whom this that
these those am is are was were be been being have has had having do does did doing a an the and
but if or because as until while of at by for with about against between into through during
before after above below to from up down in out on off over under again further then once here
there when where why how all any both each few more most other some such no nor not only own
same so than too very s t can will just don should now i'll you'll he'll she'll we'll they'll
i'd you'd he'd she'd we'd they'd i'm you're he's she's it's we're they're i've we've you've
they've isn't aren't wasn't weren't haven't hasn't hadn't don't doesn't didn't won't wouldn't
shan't shouldn't mustn't can't couldn't cannot could here's how's let's ought that's there's
what's when's where's who's why's would
"""

# Negations kept although Spark's English stop-word list contains them.
KEPT_NEGATIONS = ("against", "no", "not")


def _sql_arg(col: str | Column) -> str:
    """SQL text for a column name; Column arguments are not accepted here."""
    if isinstance(col, Column):
        raise TypeError("pass a column name to the *_sql builders")
    return "`" + col.replace("`", "``") + "`"


def _lit(text: str) -> str:
    return "r'" + text + "'"


def strip_mentions_hashtags_sql(x: str) -> str:
    return f"regexp_replace({x}, {_lit(MENTION_OR_HASHTAG)}, ' ')"


def strip_links_sql(x: str) -> str:
    return f"regexp_replace({x}, {_lit(LINK)}, ' ')"


def strip_markup_sql(x: str) -> str:
    return f"regexp_replace({x}, {_lit(MARKUP)}, ' ')"


def squeeze_repeats_sql(x: str) -> str:
    return f"regexp_replace({x}, {_lit(REPEAT_RUN)}, '$1$1')"


def message_text_sql(x: str) -> str:
    """A received line without outer white space (up to U+0020); null if nothing is left."""
    return f"nullif(regexp_replace({x}, {_lit(OUTER_BLANKS)}, ''), '')"


def clean_text_sql(x: str) -> str:
    """Steps 1 to 4; null text counts as empty."""
    return squeeze_repeats_sql(strip_markup_sql(strip_links_sql(
        strip_mentions_hashtags_sql(f"coalesce({x}, '')"))))


def tokenize_sql(x: str) -> str:
    """Step 5: lower-case ASCII word runs, in order; null text gives []."""
    return f"regexp_extract_all(lower(coalesce({x}, '')), {_lit(TOKEN)}, 0)"


def stop_words() -> list[str]:
    """Spark ML's English stop words without the kept negations."""
    return [w for w in SPARK_ENGLISH_STOP_WORDS.split() if w not in KEPT_NEGATIONS]


def remove_stop_words_sql(x: str, words: list[str] | None = None) -> str:
    """Step 6: drop stop words, comparing case-insensitively; order and repeats stay."""
    words = stop_words() if words is None else words
    quoted = ", ".join("'" + w.replace("'", "''") + "'" for w in words)
    return f"filter({x}, t -> NOT lower(t) IN ({quoted}))"


def terms_sql(x: str, words: list[str] | None = None) -> str:
    """All six steps: text to terms."""
    return remove_stop_words_sql(tokenize_sql(clean_text_sql(x)), words)


def message_text(col: str) -> Column:
    """The line as a message: outer white space removed, null if nothing is left."""
    return F.expr(message_text_sql(_sql_arg(col)))


def tags(col: str) -> Column:
    """Distinct mentions and hashtags, lower-cased with their sign, and ``''`` for any text."""
    found = f"regexp_extract_all(coalesce({_sql_arg(col)}, ''), {_lit(MENTION_OR_HASHTAG)}, 0)"
    return F.expr(f"array_distinct(array_append(transform({found}, t -> lower(t)), ''))")


def strip_mentions_hashtags(col: str) -> Column:
    """Replace ``@`` or ``#`` with the ASCII word after it by one space."""
    return F.expr(strip_mentions_hashtags_sql(_sql_arg(col)))


def strip_links(col: str) -> Column:
    """Replace lower-case ``http`` and the non-blank run after it by one space."""
    return F.expr(strip_links_sql(_sql_arg(col)))


def strip_markup(col: str) -> Column:
    """Replace, per line, the span from the first ``<`` to the last ``>`` by one space."""
    return F.expr(strip_markup_sql(_sql_arg(col)))


def squeeze_repeats(col: str) -> Column:
    """Shorten runs of three or more equal ASCII word characters to two."""
    return F.expr(squeeze_repeats_sql(_sql_arg(col)))


def clean_text(col: str) -> Column:
    """Steps 1 to 4 on one text column, null read as empty."""
    return F.expr(clean_text_sql(_sql_arg(col)))


def tokenize(col: str) -> Column:
    """Lower-case runs of ASCII word characters; never null."""
    return F.expr(tokenize_sql(_sql_arg(col)))


def remove_stop_words(col: str, words: list[str] | None = None) -> Column:
    """Drop stop words from a token array column, keeping the negations."""
    return F.expr(remove_stop_words_sql(_sql_arg(col), words))


def terms(col: str, words: list[str] | None = None) -> Column:
    """The full preparation: text column to an array of terms, never null."""
    return F.expr(terms_sql(_sql_arg(col), words))
