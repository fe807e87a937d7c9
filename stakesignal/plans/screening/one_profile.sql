-- uses: signal_profiles
FROM signal_profiles WHERE record_label IN (SELECT record_label FROM ranked_view NATURAL JOIN record_labels WHERE list_position = 1)
