-- uses: completeness_24h_stream
SELECT * FROM completeness_24h_stream QUALIFY window_end = max(window_end) OVER (PARTITION BY station)
