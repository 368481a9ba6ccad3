{{build_intraday_features}}
