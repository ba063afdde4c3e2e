SELECT count(*) AS rule_count, round(max(lift), 4) AS max_lift, round(max(confidence), 4) AS max_confidence
FROM association_rules
