SELECT response_id, position, snapshot_date, symbol, rate, date, quoted_at FROM ${quotes}
