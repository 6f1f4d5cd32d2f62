"""enrollsight: job-change classification and film-rating reports on Spark.

Two families of jobs live here:

* enrollee jobs read a labelled table of course enrollees (``aug_train``) and a
  table of enrollees to score (``aug_test``), turn twelve numeric attributes into
  feature vectors, split rows reproducibly, fit and compare linear SVM, logistic
  regression, decision tree and naive Bayes models, tune trees and write
  predictions;
* rating jobs read ``ratings`` and ``movies`` and build cleaned tables, grouped
  and top-k reports, and streaming versions of them.

Everything runs as DataFrame plans; only model parameters and metric rows reach
the Spark driver.
"""

from enrollsight.schema import FEATURES, ID, LABEL

__all__ = ["FEATURES", "ID", "LABEL"]
