"""URL filter: explicit host rules first, then a classifier of URL spelling.

The classifier is a logistic regression on hashed character trigrams of host
and path, fitted to a small table of labelled URLs.  Everything runs as
DataFrame operations.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellhouse.llm.common import table

# (host and path prefix, verdict)
HOST_RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
              ("net/es/", "block"), ("net/fr/", "block"))

# URLs made up as training examples: pages worth crawling, and spam.  Both kinds
# use the same domains and path styles, so that only their words differ.
GOOD_URLS = """
https://www.citylibrary.example.org/catalogue/item/4821
https://docs.pumpcontrol.example.net/manual/install.html
http://news.harbourtimes.example.org/2021/05/14/ferry-timetable
https://kitchen-notes.example.net/bread/sourdough-starter
https://museum.example.org/exhibitions/bronze-age
https://physics.stateuniversity.example.net/courses/optics/lecture-3.pdf
https://forum.woodworking.example.org/thread/9917?page=2
http://weather.example.net/forecast/coast/tomorrow
https://www.cityhall.example.org/services/waste-collection
https://history-journal.example.net/articles/trade-routes
https://trailmaps.example.org/mountains/north-ridge
http://childrens-hospital.example.net/advice/fever
https://gardening.example.org/roses/pruning
https://opendata.example.net/datasets/rainfall/about
https://www.bicycle-repair.example.org/guides/chain
https://chess-club.example.net/tournaments/results/2019
http://parliament.example.org/debates/transcript/771
https://astronomy.example.net/telescopes/mirrors
https://www.railway.example.org/stations/central
https://poetry.example.net/authors/letters
https://school.example.org/maths/fractions
https://blog.softwareteam.example.net/posts/release-notes
http://birdwatching.example.org/species/heron
https://www.townorchestra.example.net/concerts/spring
https://legal-aid.example.org/tenants/questions
https://geology.example.net/minerals/quartz.html
https://farmers-market.example.org/opening-hours
https://translation.example.net/dictionary/verbs
https://marinebiology.example.org/research/seagrass
http://local-archive.example.net/photographs/bridge/12
""".split()
SPAM_URLS = """
http://royal-casino-slots.example.org/bonus/item/4821
https://casino-bonus-codes.example.net/play.html
https://www.onlinecasino777.example.org/jackpot
http://pokerbets.example.net/sports-betting/odds-today
https://free-spins-jackpot.example.org/register/now
http://discount-viagra.example.net/order/no-prescription
https://buy-pills-online.example.org/pharmacy/discount
http://www.pharmacy-discount.example.net/weight-loss-pills
https://miracle-diet-pills.example.org/lose-weight-fast
http://hot-singles-tonight.example.net/webcam
https://xxx-videos.example.org/adult/free/12
http://adult-webcams-live.example.net/sex-chat
https://www.escort-dating.example.org/adult/hot-girls
http://porn-tube.example.net/xxx/2019
https://instant-payday-loans.example.org/apply-now
http://fast-cash-loans.example.net/no-credit-check
https://earn-money-fast.example.org/work-from-home
http://crypto-doubler.example.net/invest/guaranteed-profit
https://free-iphone-winner.example.org/claim-your-prize
http://lottery-winner.example.net/claim/prize/771
https://replica-watches-cheap.example.org/rolex
http://cheap-designer-bags.example.net/replica/sale
https://buy-followers-cheap.example.org/likes
http://seo-backlinks-cheap.example.net/buy/traffic
https://free-crack-keygen.example.org/download/full-version
http://warez-torrents.example.net/serial-keygen.html
https://win-free-gift-cards.example.org/survey/winner
http://best-betting-tips.example.net/win-big
https://click-here-free.example.org/offer?page=2
http://cheap-meds-rx.example.net/buy-now
""".split()


def host_of(url: Column) -> Column:
    """The host after the first ``://``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """From the host's end up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def with_grams(urls: DataFrame) -> DataFrame:
    """Overlapping trigrams of host and path, digits made alike."""
    text = F.concat(F.lit("^"), F.regexp_replace(F.concat("host", "path"), "[0-9]+", "0"), F.lit("$"))
    return urls.withColumn("grams", F.regexp_extract_all(text, F.lit("(?s)(?=(...))"), F.lit(1)))


def labelled_urls(spark: SparkSession) -> DataFrame:
    rows = [(u, 0.0) for u in GOOD_URLS] + [(u, 1.0) for u in SPAM_URLS]
    return spark.createDataFrame(rows, "url string, label double").coalesce(1)


def fit_url_classifier(labelled: DataFrame, features: int = 1 << 14) -> PipelineModel:
    """Fit the classifier to a table of ``url`` and ``label`` (1: block)."""
    rows = labelled.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "label")
    return Pipeline(stages=[
        HashingTF(inputCol="grams", outputCol="features", numFeatures=features, binary=True),
        LogisticRegression(regParam=0.01, maxIter=50)]).fit(with_grams(rows))


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule whose host is the URL's or a parent domain of it and
    whose path begins the URL's; null without one."""
    found = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, prefix = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + prefix)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def judge_urls(pages: DataFrame, model: PipelineModel, rules: Sequence[tuple[str, str]] = HOST_RULES) -> DataFrame:
    """Allow or block each URL.

    Returns for each row of ``pages`` (``page_id``, ``url``) its ``host`` and
    ``path``, the ``rule`` that decided or null, the ``verdict``, and the
    classifier's ``spam_score``, which decides where no rule fits.  A null URL
    or one without ``://`` has an empty host and path and is judged by the
    classifier; null ids and repeated rows are kept, other columns ignored.
    """
    parsed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = model.transform(with_grams(parsed).withColumn("rule", rule_for(F.col("host"), F.col("path"), rules)))
    verdict = F.lit(None).cast("string")
    for rule, says in rules:
        verdict = F.when(F.col("rule") == rule, says).otherwise(verdict)
    score = vector_to_array("probability")[1]
    return judged.select("page_id", "host", "path", "rule",
                         F.coalesce(verdict, F.when(score >= 0.5, "block").otherwise("allow")).alias("verdict"),
                         score.alias("spam_score"))


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A verdict for the URL of every page."""
    return judge_urls(table(spark, sf_dir, "pages", "page_id", "url"), fit_url_classifier(labelled_urls(spark)))
