SELECT snapshot_date, symbol, rate, date FROM ${quotes} WHERE is_current
