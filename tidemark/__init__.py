"""tidemark: subscription and product analytics as composable Spark DataFrame functions.

From three raw inputs (users, product events, subscription records) the package builds
staging views and mart tables for user lifecycle, recurring revenue, retention, feature
adoption, activation, engagement, conversion and A/B tests, plus metric rollups and
data-quality checks.  Every operator takes and returns DataFrames and leaves planning to
Catalyst; nothing is collected to the driver.
"""

__version__ = "0.1.0"
