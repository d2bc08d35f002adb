-- uses: combine_sources
SELECT * EXCLUDE (source) FROM combine_sources WHERE source = 'VNDirect'
