"""A seed dataset of labelled URLs for users who do not have their own labels yet."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession

# Site names typical of gambling, drug spam, adult content, ad networks, piracy and fraud.
_UNWANTED_SITES = """
    casino online-casino casino-bonus poker-room slots-jackpot lucky-roulette sports-bets best-betting bets-live
    win-big win-cash free-spins free-money pills-online diet-pills cheap-meds cheap-viagra no-prescription
    xxx-videos porn-hd adult-cams adult-dating escort-girls ads-server popup-ads banner-ads click-track track-pixel
    ad-tracker warez-crack free-keygen replica-watches payday-loans crypto-giveaway claim-prize verify-account
""".split()

# Site names typical of reference works, news, science, public services and hobbies.
_WANTED_SITES = """
    encyclopedia dictionary city-library open-archive the-daily-news morning-herald weather science-journal
    university math-notes history-museum national-statistics health-service town-council travel-guide recipes
    gardening book-reviews theatre music-theory free-software developer-docs forum photography nature-trails
    sports-club online-courses language-learning engineering astronomy parenting education philosophy radio-station
    home-and-kitchen
""".split()

# Apply every template to every site name so that no prefix, suffix or path pattern correlates with the label.
_URL_TEMPLATES = (
    "https://{}.example.com/",
    "https://www.{}.example.org/en/2041.html",
    "http://m.{}.example.net/articles/17",
    "https://blog.example.com/{}/",
)


def build_seed_examples(spark: SparkSession) -> DataFrame:
    """Return synthetic URLs under the reserved example domains, with columns ``url`` and ``blocked``."""
    sites = [*product(_UNWANTED_SITES, [True]), *product(_WANTED_SITES, [False])]
    rows = [
        (template.format(site), blocked)
        for (site, blocked), template in product(sites, _URL_TEMPLATES)
    ]
    return spark.createDataFrame(rows, "url string, blocked boolean")
