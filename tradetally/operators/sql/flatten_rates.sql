SELECT response_id, position, snapshot_date, time, sent_symbol AS symbol, sent_rate AS rate FROM ${quotes}
