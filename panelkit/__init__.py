"""Panel indicator analytics on Spark.

A panel is a table of entities (districts) nested in groups (states), measured on
many numeric indicators in several periods (survey rounds).  The package offers
reusable DataFrame operators (``panelkit.operators``), readers and typing rules
for delivered data (``panelkit.sources``), column-expression helpers
(``panelkit.functions``), ready-made health-survey reports
(``panelkit.plans``) and incremental jobs over correction feeds and delivered
files (``panelkit.streaming``).  Every operator returns a lazy DataFrame; none
collects, caches or changes session settings.
"""

__version__ = "0.1.0"
