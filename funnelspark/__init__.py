"""funnelspark: marketing and sales-funnel analytics for ticketed events, as Spark jobs.

Start with :mod:`funnelspark.jobs` (every report as a function of a session and
a folder of tables) or :class:`funnelspark.plans.model.MarketingModel` (every
report over DataFrames from any source).
"""
