-- Writing as CSV and reading back loses nothing.
SELECT * FROM ${prepare_features}
