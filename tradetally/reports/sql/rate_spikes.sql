WITH rates AS ${day_rates}
SELECT this.symbol, this.date, this.rate, median(other.rate) AS baseline, CAST(count(*) AS INTEGER) AS num_neighbours
FROM rates AS this JOIN rates AS other ON other.symbol = this.symbol AND abs(other.date - this.date) BETWEEN 1 AND 7
GROUP BY this.symbol, this.date, this.rate
HAVING num_neighbours >= 4 AND (this.rate > 3 * baseline OR this.rate < baseline / 3)
