-- uses: completeness_24h, clock
SELECT * FROM completeness_24h WHERE window_end <= (SELECT watermark FROM clock)
