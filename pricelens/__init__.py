"""pricelens: marketplace phone-listing analytics on Spark.

The library lands search-result pages as raw listing records, cleans and
deduplicates them, extracts phone specifications from free-text titles, builds
imputed, one-hot encoded and standardised feature vectors, fits a linear price
model by full-batch gradient descent and reports on its errors.

Every operator is a ``DataFrame -> DataFrame`` or ``Column -> Column``
function; anything learned has a ``fit`` step that returns a small, driver-side
state object (medians, label lists, scaling statistics, weights) whose size is
bounded by the model, never by the data.
"""

__version__ = "0.1.0"
