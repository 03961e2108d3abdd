SELECT * EXCLUDE (audit) FROM @policy_findings WHERE audit = 'baseline'
